"""Integer parsing and field counting against brute-force Python versions."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.functions.text import java_field_count, strip, to_int

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def parse_int(text: str):
    """Optional sign, then one or more decimal digits of any script, in 32-bit range."""
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all(unicodedata.category(ch) == "Nd" for ch in body):
        return None
    value = int("".join(str(unicodedata.decimal(ch)) for ch in body))
    value = -value if text.startswith("-") else value
    return value if INT_MIN <= value <= INT_MAX else None


def field_count(text: str) -> int:
    """Pieces of a comma split once trailing empty pieces are dropped."""
    pieces = text.split(",")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return len(pieces)


pieces = st.sampled_from(["0", "7", "12", "٣", "５", "+", "-", " ", "\t", "a", ".", ",", "9999999999", "2147483647", ""])
texts = st.lists(pieces, max_size=6).map("".join)


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_integer_parsing(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r["i"]: r["v"] for r in df.select("i", to_int(F.col("s")).alias("v")).collect()}
    assert got == {i: parse_int(v) for i, v in enumerate(values)}


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_field_count_and_strip(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", java_field_count(F.col("s")).alias("n"), strip(F.col("s")).alias("t")).collect()
    strip_set = "".join(chr(c) for c in range(0x21))
    assert {r["i"]: (r["n"], r["t"]) for r in rows} == {
        i: (field_count(v), v.strip(strip_set)) for i, v in enumerate(values)
    }
