"""Compare the word use of document sources within each language.

Every source of a language, and the language itself, has one count per term. The counts
of a block of terms form a segment tree. Equal subtrees are one node, whoever's tree they
are in, so two trees are compared by descending both at once and pricing every pair of
nodes that meets only once, however often it does. Terms are laid out by frequency, which
makes long runs of small equal counts and so few different nodes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.common import stored, text_or_empty

SCALE = 1_000_000_000  # shares of a source's words are counted in billionths
BLOCK_TERMS = 4096
BLOCK_CELLS = 1 << 21  # counts of all sources that one task holds for a block
HELD_COUNTS = 500_000  # counts that a task gathers before it passes them on

# Terms are runs of letters and of everything beyond ASCII. Only A-Z are lower-cased.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

COUNTS = "lang string, source string, term string, count long, docs long"
FINDINGS = "source string, part string, item string, value long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, and an empty term for each source."""
    counts: dict[tuple, tuple[Counter, Counter]] = {}

    def rows() -> pa.RecordBatch:
        found = [(*group, term, n, docs[term]) for group, (total, docs) in counts.items() for term, n in total.items()]
        columns = list(zip(*found, strict=True)) or [[]] * 5
        types = [pa.string()] * 2 + [pa.binary()] + [pa.int64()] * 2
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        return pa.RecordBatch.from_arrays(
            arrays[:2] + [arrays[2].cast(pa.string())] + arrays[3:], names=["lang", "source", "term", "count", "docs"]
        )

    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            total, docs = counts.setdefault((lang.as_py(), source.as_py()), (Counter({b"": 0}), Counter()))
            terms = text.as_py().translate(LETTERS).split()
            total.update(terms)
            docs.update(set(terms))
        if sum(len(total) for total, _ in counts.values()) > HELD_COUNTS:
            yield rows()
            counts.clear()
    yield rows()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``term``, ``docs`` and ``counts`` by source: ``array<struct<source, count>>``."""
    texts = docs.select(text_or_empty("lang").alias("lang"), text_or_empty("source").alias("source"), text_or_empty().cast("binary"))
    partial = texts.mapInArrow(_count_terms, COUNTS).repartition("lang", "term")
    by_source = partial.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    return by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("counts")
    )


def shares(counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (counts + 1) / words), exactly, for up to 9 * 10**15 ``words``."""
    rest, share = counts + 1, 0
    for _ in range(3):  # three digits at a time, to stay within 64 bits
        digits, rest = np.divmod(rest * 1000, words)
        share = share * 1000 + digits
    return 1 + share


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class SharedTrees:
    """Segment trees over the rows of ``counts``, in which equal subtrees are one node."""

    def __init__(self, counts: np.ndarray):
        size = 1 << max(0, counts.shape[1] - 1).bit_length()
        # Places beyond the last term hold -1 and cost nothing.
        padded = np.pad(counts, ((0, 0), (0, size - counts.shape[1])), constant_values=-1)
        self.counts, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        self.levels = []  # children of each node, level by level upwards
        while nodes.shape[1] > 1:
            width = int(nodes.max()) + 1
            pairs, nodes = np.unique(nodes[:, ::2] * width + nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(len(counts), -1)
            self.levels.append((pairs // width, pairs % width))
        self.roots = nodes[:, 0]

    def meetings(self, one: int, others: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pairs of counts that meet in tree ``one`` and each of ``others``, with their number.

        Returns the place in ``others``, both counts and how many terms have them.
        """
        place, times = np.arange(len(others)), np.ones(len(others), dtype=np.int64)
        a, b = np.full(len(others), self.roots[one]), self.roots[others]
        for left, right in reversed(self.levels):
            place, times = np.tile(place, 2), np.tile(times, 2)
            a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
            width = int(max(a.max(), b.max())) + 1
            met, first, same = np.unique((place * width + a) * width + b, return_index=True, return_inverse=True)
            times = np.bincount(same, weights=times, minlength=len(met)).astype(np.int64)
            place, a, b = place[first], a[first], b[first]
        real = self.counts[a] >= 0
        return place[real], self.counts[a[real]], self.counts[b[real]], times[real]


def _compare(block: pd.DataFrame, top: int) -> pd.DataFrame:
    """Findings of one block of terms: each pair of sources, and the best terms of each source."""
    named = block["term"].isna()
    groups = block[named].sort_values("source")
    sources, words = groups["source"].to_numpy(), groups["words"].to_numpy(dtype=np.int64)
    lang_words = int(groups["lang_words"].iloc[0])
    places, terms = pd.factorize(block.loc[~named, "term"])
    counts = np.zeros((len(sources) + 1, len(terms)), dtype=np.int64)
    counts[np.searchsorted(sources, block.loc[~named, "source"].to_numpy()), places] = block.loc[~named, "count"]
    counts[-1] = counts.sum(axis=0)  # the language
    order = np.argsort(-counts[-1], kind="stable")
    counts, terms = counts[:, order], np.asarray(terms, dtype=object)[order]
    found = []

    def add(source, part: str, item, value) -> None:
        found.append(pd.DataFrame({"source": source, "part": part, "item": item, "value": value}))

    trees = SharedTrees(counts) if len(terms) else None
    for one in range(len(sources) - 1):
        others = np.arange(one + 1, len(sources))
        there = back = np.zeros(len(others), dtype=np.int64)
        if trees:
            place, a, b, times = trees.meetings(one, others)
            p, q = shares(a, words[one]), shares(b, words[others[place]])
            there, back = there.copy(), back.copy()
            np.add.at(there, place, times * divergence(p, q))
            np.add.at(back, place, times * divergence(q, p))
        add(sources[one], "pair", sources[others], there)
        add(sources[others], "pair", sources[one], back)
    for one in range(len(sources) if trees else 0):
        _, a, b, _ = trees.meetings(one, np.array([len(sources)]))
        p, q = shares(a, words[one]), shares(b, lang_words)
        price = {(x, y): v for x, y, v in zip(a, b, np.where((a > 0) & (p > q), divergence(p, q), -1), strict=True)}
        own = np.flatnonzero(counts[one])
        values = np.array([price[pair] for pair in zip(counts[one, own], counts[-1, own], strict=True)], dtype=np.int64)
        own, values = own[values >= 0], values[values >= 0]
        if len(own) > top:  # all that can be among the first, ties included
            least = np.partition(values, len(values) - top)[len(values) - top]
            own, values = own[values >= least], values[values >= least]
        add(sources[one], "term", terms[own], values)
    return pd.concat(found) if found else pd.DataFrame({"source": [], "part": [], "item": [], "value": []})


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """How far the sources of each language differ from each other, and by which terms.

    Reads ``lang``, ``source`` and ``text``, each '' where null. A language keeps the terms
    that occur in at least ``least_docs`` of its documents. A source's share p of a term is
    smoothed, in billionths; the divergence of p from q is floor((p - q)^2 / q). Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` from 1 by falling value,
    then item:

    - part ``pair``: the other sources of the language, with the divergence over all terms;
    - part ``term``: the ``top`` terms that the source has more of than its language.

    Repeated rows count each time. A source without terms is compared like any other. An
    empty table gives no rows.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = counts.where((F.col("term") != "") & (F.col("docs") >= least_docs))
    words = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("count").alias("n"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    # One row per source: what divides its counts, and how its language is cut into blocks.
    all_sources = Window.partitionBy("lang")
    groups = (
        counts.where("term = ''")
        .select("lang", F.inline("counts"))
        .select("lang", "source")
        .join(words, ["lang", "source"], "left")
        .join(terms, "lang", "left")
        .na.fill(0, ["n", "terms"])
        .withColumn("lang_words", F.sum("n").over(all_sources) + F.col("terms"))
        .withColumn("size", F.least(F.lit(BLOCK_TERMS), F.ceil(F.lit(BLOCK_CELLS) / (F.count("*").over(all_sources) + 1))))
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / F.col("size"))))
        .withColumn("words", F.col("n") + F.col("terms"))
    )
    groups = stored(groups, "word-groups")
    cuts = groups.groupBy("lang").agg(F.max("blocks").alias("blocks"))
    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    of_terms = kept.join(cuts, "lang").select("lang", block.alias("block"), "term", F.inline("counts"))
    of_groups = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = of_terms.unionByName(
        of_groups.select("lang", "block", "source", "words", "lang_words"), allowMissingColumns=True
    )
    compare = lambda key, block: _compare(block, top).assign(lang=key[0])
    found = rows.groupBy("lang", "block").applyInPandas(compare, f"lang string, {FINDINGS}")
    values = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return values.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
