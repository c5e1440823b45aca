"""Fingerprints and what they tell, against the whole sets of word sequences."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from roadpulse.llm.fingerprints import as_text, containment, distinct_sequences, fingerprint, merged, resemblance


def sequences(text, words=5):
    found = (text or "").split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def compare(spark, pairs, size):
    rows = spark.createDataFrame(pairs, "one string, other string").select(
        "one", "other", fingerprint(F.col("one"), size).alias("a"), fingerprint(F.col("other"), size).alias("b")
    )
    a, b = F.col("a"), F.col("b")
    return rows.select(
        "one",
        "other",
        resemblance(a, b, size).alias("alike"),
        containment(a, b, size).alias("held"),
        distinct_sequences(a, size).alias("different"),
        as_text(a).alias("text"),
    ).collect()


def truth(one, other):
    a, b = sequences(one), sequences(other)
    return (len(a & b) / len(a | b) if a | b else 1.0, len(a & b) / len(a) if a else 1.0, len(a))


def test_short_texts_are_compared_exactly(spark):
    texts = ["a b c d e f g", "a b c d e f h", "a  b\tc d e f g\n", "a b", "b a", "", " \n", None, "A b c d e f g", "x " * 50]
    for row in compare(spark, [(a, b) for a in texts for b in texts], 256):
        assert (row.alike, row.held, row.different) == pytest.approx(truth(row.one, row.other))


def test_long_texts_are_compared_closely(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefghij", k=4))
    pairs = []
    for kept in (0, 1000, 3000, 6000):
        text = [word() for _ in range(6000)]
        pairs.append((" ".join(text), " ".join(text[:kept] + [word() for _ in range(9000 - kept)])))
    for row in compare(spark, pairs, 256):
        alike, held, different = truth(row.one, row.other)
        assert row.alike == pytest.approx(alike, abs=0.1)
        assert row.held == pytest.approx(held, abs=0.2)
        assert row.different == pytest.approx(different, rel=0.25)
        assert len(row.text) == 256 * 16


def test_parts_merge_into_the_fingerprint_of_the_whole(spark):
    words = [str(n) for n in range(3000)]
    # The parts overlap by four words, so that no sequence is cut.
    row = spark.createDataFrame([(" ".join(words), " ".join(words[:1004]), " ".join(words[1000:]))], "whole string, a string, b string")
    parts = merged(fingerprint(F.col("a")), fingerprint(F.col("b")))
    assert row.select(parts == fingerprint(F.col("whole"))).first()[0]
