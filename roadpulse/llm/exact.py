"""Exact deduplication by recipes of content-defined chunks.

Each text is cut where its own content says so, and only references to the chunks
travel: chunks are deduplicated to verified identifiers, a text becomes the ordered
list of its chunks' identifiers, and equal lists are equal texts. Long texts are read
once and never shuffled.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import stored, text_or_empty, with_totals

LEAST, MEAN, MOST = 512, 2048, 32768  # bytes of a chunk
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
RECIPES = "row long, doc_id long, text_sha256 string, chunks array<binary>"


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of ``data`` end: at least ``LEAST`` and at most ``MOST`` bytes each.

    A cut is due where a hash of the 16 bytes before it is small, so the same passage
    is cut alike in every text. Empty data is one empty chunk.
    """
    rolling = BYTE_VALUES[data]
    multiplier = 0x9E3779B1
    for width in (1, 2, 4, 8):
        rolling[width:] += rolling[:-width] * np.uint32(multiplier)
        multiplier = multiplier * multiplier % 2**32
    due = (np.flatnonzero(rolling < 2**32 // MEAN) + 1).tolist()
    ends, start = [], 0
    while len(data) - start > LEAST:
        i = bisect_left(due, start + LEAST)
        start = min(due[i] if i < len(due) else len(data), start + MOST, len(data))
        ends.append(start)
    return ends if ends and start == len(data) else [*ends, len(data)]


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, chunks = [], []
        for text in batch.column(2).cast(pa.binary()):
            raw = text.as_py()
            digests.append(hashlib.sha256(raw).hexdigest())
            start, found = 0, []
            for end in chunk_ends(np.frombuffer(raw, dtype=np.uint8)):
                found.append(hashlib.sha256(raw[start:end]).digest())
                start = end
            chunks.append(found)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(digests, pa.string()), pa.array(chunks, pa.list_(pa.binary()))],
            names=["row", "doc_id", "text_sha256", "chunks"],
        )


def exact_groups(docs: DataFrame, row: str | None = None) -> DataFrame:
    """Group rows of ``docs`` with identical text and choose the one to keep.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` of the group), ``group_size``, ``kept``, ``text_sha256`` and ``row``, a
    number that tells rows apart: the column of ``docs`` that the argument names, or one
    made here. Null text counts as empty. If the kept ``doc_id`` itself is repeated in its
    group, one of its rows is kept. A null ``doc_id`` is kept only if its group has no
    other. Other columns are not read; an empty table gives no rows.
    """
    texts = docs.select(
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    recipes = stored(texts.mapInArrow(_recipes, RECIPES), "chunk-recipes")

    # A chunk travels as a 64-bit key, which is verified to stand for one content only. Where
    # it stands for several, told apart by their SHA-256, a version says which one is meant.
    chunks = recipes.select("row", F.posexplode("chunks").alias("place", "digest")).withColumn(
        "key", F.xxhash64("digest")
    )
    contents = chunks.groupBy("key").agg(F.sort_array(F.collect_set("digest")).alias("contents"))
    # As good as always empty, so that chunks need not meet by key, however common one is.
    several = stored(contents.where(F.size("contents") > 1), "shared-chunk-keys")
    identified = chunks.join(several, "key", "left").select(
        "row", "place", "key", F.coalesce(F.array_position("contents", F.col("digest")), F.lit(1)).alias("version")
    )
    lists = identified.groupBy("row").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("place", "key", "version"))),
            lambda c: F.struct(c["key"].alias("key"), c["version"].alias("version")),
        ).alias("recipe")
    )
    members = recipes.select("row", "doc_id", "text_sha256").join(lists, "row")
    totals = {"keep": (F.max(F.struct("doc_id", "row")), F.max), "group_size": (F.count("*"), F.sum)}
    return with_totals(members, "recipe", "row", totals).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
        "row",
    )
