"""Toxicity scores from a logistic regression trained online with FTRL-proximal.

Features are hashed words, neighbouring word pairs and pairs that skip one word.
Every coordinate has its own learning rate, and L1 regularisation leaves most
weights at zero, so the model is a short list that travels to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import text_or_empty
from roadpulse.llm.hashing import WordHasher, mixed

BITS = 20

# Words are runs of letters and digits; every byte of a non-ASCII character counts as one.
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def text_features(hasher: WordHasher, text: str) -> np.ndarray:
    """Distinct buckets of the text's words, word pairs and skipping pairs, in lower case."""
    words = hasher.words(text.lower())
    pairs = words[:-1] * np.uint64(0xA0761D6478BD642F) + words[1:]
    skips = words[:-2] * np.uint64(0x8EBC6AF09C88C6E3) + words[2:]
    buckets = mixed(np.concatenate([words, pairs, skips])) >> np.uint64(64 - BITS)
    return np.unique(buckets.astype(np.int32))


def fit_ftrl(
    rows: list[tuple[np.ndarray, int]],
    passes: int = 3,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 2.0,
) -> np.ndarray:
    """Weights learnt from (buckets, label) rows; the last weight is the bias.

    One row moves a coordinate by less than 1 in each pass. ``l1`` counts per pass, so
    with 2 a feature needs several rows to get a weight at all.
    """
    l1 *= passes
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1 * (np.asarray(at) != 2**BITS), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha)

    for _ in range(passes):
        for buckets, label in rows:
            at = np.append(buckets, 2**BITS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha * w
            n[at] += slope * slope
    return weights(np.arange(2**BITS + 1))


def train_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> list[tuple[int, float]]:
    """Non-zero weights (bucket, weight), learnt from at most ``most_rows`` labelled rows.

    ``labels`` holds ``doc_id`` and ``toxic``; rows with a null in either are not
    used, and the rows are chosen by a hash of ``doc_id``. The texts are turned into
    features where they lie; one task then learns from that bounded sample. Without
    any labelled text the model is empty and scores everything 0.5.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_rows)
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(IN_WORD)
        for batch in batches:
            buckets = [text_features(hasher, text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(buckets, pa.list_(pa.int32()))],
                names=["doc_id", "toxic", "buckets"],
            )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (np.asarray(buckets.values), toxic.as_py())
            for batch in batches
            for toxic, buckets in zip(batch.column(1), batch.column(2), strict=True)
        ]
        if rows:
            weights = fit_ftrl(rows)
            at = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], names=["bucket", "weight"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    # The chosen rows are at most ``most_rows`` pairs of numbers.
    sample = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
    ordered = (
        sample.mapInArrow(featurize, "doc_id long, toxic int, buckets array<int>")
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "buckets")
    )
    found = ordered.mapInArrow(learn, "bucket long, weight double").collect()
    return [(row["bucket"], row["weight"]) for row in found]


def toxicity_score(model: list[tuple[int, float]], text: Column) -> Column:
    """Probability that ``text`` is toxic, from 0 to 1; null counts as empty."""
    at = np.array([bucket for bucket, _ in model], dtype=np.int64)
    values = np.array([weight for _, weight in model], dtype=np.float64)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher, weights = WordHasher(IN_WORD), np.zeros(2**BITS + 1)
        weights[at] = values
        for texts in batches:
            sums = np.array([weights[text_features(hasher, t)].sum() for t in texts], dtype=np.float64) + weights[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return score(F.coalesce(text, F.lit("")))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))
