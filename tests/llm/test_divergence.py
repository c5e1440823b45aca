"""Word use of document sources against a plain count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from roadpulse.llm.divergence import SharedTrees, shares, source_divergence

COLUMNS = "doc_id long, text string, lang string, source string, count string, term string"


def brute_force(rows, least_docs, top):
    """Findings computed term by term."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = []

    def ranked(group, part, values, limit):
        order = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))
        found.extend((*group, part, item, value, i + 1) for i, (item, value) in enumerate(order[:limit]))

    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        groups = {source: c for (of, source), c in counts.items() if of == lang}

        def share(of):
            words = sum(of[t] for t in kept)
            return {t: 1 + 10**9 * (of[t] + 1) // (words + len(kept)) for t in kept}

        p = {source: share(c) for source, c in groups.items()}
        q = share(sum(groups.values(), Counter()))
        price = lambda a, b: (a - b) ** 2 // b
        for source in groups:
            others = {o: sum(price(p[source][t], p[o][t]) for t in kept) for o in groups if o != source}
            ranked((lang, source), "pair", others, None)
            more = {t: price(p[source][t], q[t]) for t in kept if groups[source][t] and p[source][t] > q[t]}
            ranked((lang, source), "term", more, top)
    return sorted(found)


def found(spark, rows, **options):
    table = [(i, text, lang, source, "c", "t") for i, (text, lang, source) in enumerate(rows)]
    return sorted(tuple(r) for r in source_divergence(spark.createDataFrame(table, COLUMNS), **options).collect())


def test_findings_equal_a_plain_count(spark):
    draw = random.Random(5)
    words = ["Stone", "stone", "river", "d'eau", "Über", "über", "naïve", "éte", "x1y", "tide", "moss", "東京"]
    rows = [
        (" ".join(draw.choices(words, k=draw.randint(0, 40))), draw.choice(["aa", "bb", None]), draw.choice(["s1", "s2", "Ü", "", None]))
        for _ in range(120)
    ]
    # A null text, white space alone, a repeated row, and a source without any word.
    rows += [(None, "aa", "s9"), (" \n\t", "bb", "s2"), rows[0], rows[0], ("12 -- 7", "cc", "s1"), ("", "cc", "s2")]
    rows += [("stone " * 5000 + "moss", "aa", "s1")]
    for options in ({"least_docs": 3, "top": 3}, {"least_docs": 1, "top": 200}):
        assert found(spark, rows, **options) == brute_force(rows, **options)


def test_many_terms_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("roadpulse.llm.divergence.BLOCK_TERMS", 16)
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=3)) for _ in range(150)]
    rows = [(" ".join(draw.choices(words, k=60)), "aa", f"s{i % 7}") for i in range(60)]
    assert found(spark, rows, least_docs=3, top=5) == brute_force(rows, 3, 5)


def test_an_empty_table_has_no_findings(spark):
    assert source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0


def test_equal_subtrees_are_compared_once():
    counts = np.array([[0] * 1000 + [3], [0] * 1000 + [5]])
    one, two, count, times = SharedTrees(counts).meetings(0, np.array([1]))
    assert sorted(zip(two, count, times, strict=True)) == [(0, 0, 1000), (3, 5, 1)]
    assert max(len(left) for left, _ in SharedTrees(counts).levels) <= 4


def test_shares_are_exact_for_huge_counts():
    counts, words = np.array([0, 7 * 10**14, 8 * 10**15]), np.array([9 * 10**15] * 3)
    assert shares(counts, words).tolist() == [1 + 10**9 * (c + 1) // (9 * 10**15) for c in counts.tolist()]
