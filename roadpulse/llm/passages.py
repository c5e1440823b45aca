"""Remove passages that an earlier document already holds, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document
with a smaller id. All such strings are found by sorting suffixes, but only where
repeats can be: every string is filed under the least hash of the short strings inside
it, which equal strings share, and only stretches whose key occurs in several
documents are shipped and sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from roadpulse.llm.common import stored
from roadpulse.llm.hashing import mixed

SHORT = 16  # bytes of the short strings whose hashes are keys
BUCKET_BYTES = 16 << 20  # text whose keys are compared together
SHIPPED_ROWS = 500  # documents whose repeated strings are held at once
SORTED_BYTES = 1 << 19  # text whose repeated strings are sorted together


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one key: first start, end (exclusive) and key."""
    count = len(data) - length + 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    key = data.astype(np.uint64)
    multiplier = 0x9E3779B97F4A7C15
    for width in (1, 2, 4, 8):
        key = key[:-width] * np.uint64(multiplier) + key[width:]
        multiplier = multiplier * multiplier % 2**64
    key, width, wanted = mixed(key), 1, length - SHORT + 1
    while width < wanted:
        step = min(width, wanted - width)
        key, width = np.minimum(key[:-step], key[step:]), width + step
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    # Least hashes crowd near zero, so they are mixed again to fill all buckets alike.
    return first, np.append(first[1:], count), mixed(key[first])


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key, by its upper 20 bits."""
    return (keys >> np.uint64(44)).astype(np.int64) * buckets >> 20


def short_keys(keys: np.ndarray) -> np.ndarray:
    """The lower half of each key, which tells keys of one bucket or one text apart.

    The few that it confuses are compared in vain, nothing more.
    """
    return keys.astype(np.uint32).view(np.int32)


def equal_strings(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Number the strings of ``length`` bytes (32 at least) at ``at``: equal ones alike.

    Deep-shallow sorting. A multikey sort orders the strings by their first 16 bytes.
    Groups that still tie go down blind tries: each string is compared with the first
    of its node only, and branches by where it differs and by what stands there.
    """
    # Eight bytes from any place on, as one character.
    words = np.ndarray((len(data) - 7,), dtype=">u8", buffer=data, strides=(1,))
    head, more = words[at].astype(np.uint64), words[at + 8].astype(np.uint64)
    order = np.lexsort((more, head))
    head, more = head[order], more[order]
    new = np.append(True, (head[1:] != head[:-1]) | (more[1:] != more[:-1]))
    numbers, known = np.empty(len(at), dtype=np.int64), 0
    rest = [*range(16, length - 8, 8), length - 8]
    while len(order):
        node = np.cumsum(new) - 1
        leader = order[np.flatnonzero(new)][node]
        place, value = np.full(len(order), -1), np.zeros(len(order), dtype=np.uint64)
        for i, depth in enumerate(rest):
            own = words[at[order] + depth]
            differs = (place < 0) & (own != words[at[leader] + depth])
            place[differs], value[differs] = i, own[differs]
        same = place < 0
        numbers[order[same]] = known + node[same]
        known += node[-1] + 1
        order, node, place, value = order[~same], node[~same], place[~same], value[~same]
        branch = np.lexsort((value, place, node))
        order, node, place, value = order[branch], node[branch], place[branch], value[branch]
        changed = (node[1:] != node[:-1]) | (place[1:] != place[:-1]) | (value[1:] != value[:-1])
        new = np.append(True, changed)[: len(order)]
    return numbers


def _runs(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of several runs of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _split(bucket: np.ndarray, *columns: np.ndarray) -> tuple[list, list[list[bytes]]]:
    """Columns sorted by ``bucket``, as bytes per bucket."""
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))[: len(bucket)]
    ends = [*starts[1:], len(bucket)]
    return bucket[starts].tolist(), [[c[a:b].tobytes() for a, b in zip(starts, ends, strict=False)] for c in columns]


def _join(rows: pa.Table, name: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), dtype=dtype)


def repeated_keys(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Keys that several documents have: ``doc_id``, ``key`` (the short one).

    Every batch compares its own documents first and sends one entry per key, that of
    the smallest id, so a key that very many documents have is not gathered in a task.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.unique(stretches(np.frombuffer(t.as_buffer(), np.uint8), length)[2]) for t in batch.column(1)]
            docs = np.repeat(np.asarray(batch.column(0)), [len(k) for k in keys])
            keys = np.concatenate([np.empty(0, np.uint64), *keys])
            order = np.lexsort((docs, keys))
            keys, docs = keys[order], docs[order]
            first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
            several = ~first
            several[:-1] |= ~first[1:]
            own = -1 - (int(docs.min()) if len(docs) else 0)
            bucket = np.concatenate([np.full(several.sum(), own), bucket_of(keys[first], buckets)])
            keys, docs = np.concatenate([keys[several], keys[first]]), np.concatenate([docs[several], docs[first]])
            # By document, so that its id stands in runs and takes little room.
            order = np.lexsort((docs, bucket))
            numbers, (keys, docs) = _split(bucket[order], short_keys(keys[order]), docs[order])
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), pa.array(keys, pa.binary()), pa.array(docs, pa.binary())],
                names=["bucket", "keys", "docs"],
            )

    def match(bucket: tuple, rows: pa.Table) -> pa.Table:
        keys, docs = _join(rows, "keys", np.int32), _join(rows, "docs", np.int64)
        if bucket[0].as_py() >= 0:
            order = np.argsort(keys, kind="stable")
            keys, docs = keys[order], docs[order]
            same = keys[1:] == keys[:-1]
            several = np.append(same, False)[: len(keys)] | np.append(False, same)[: len(keys)]
            keys, docs = keys[several], docs[several]
        return pa.table({"doc_id": docs, "key": keys})

    packed = texts.mapInArrow(file, "bucket long, keys binary, docs binary")
    return packed.groupBy("bucket").applyInArrow(match, "doc_id long, key int")


def removed_spans(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Spans of ``texts`` that repeat an earlier document: ``doc_id``, ``start``, ``end``.

    ``texts`` holds ``doc_id``, ``data`` and ``keys``, the keys worth comparing.
    """

    def ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SHIPPED_ROWS) for b in batches for i in range(0, len(b), SHIPPED_ROWS)):
            found: dict[bytes, list[tuple[int, int]]] = {}
            for doc, text, keys in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                raw = text.as_py()
                first, end, own = stretches(np.frombuffer(raw, np.uint8), length)
                keep = np.isin(short_keys(own), np.asarray(keys.values))
                for a, b, key in zip(first[keep].tolist(), end[keep].tolist(), own[keep], strict=True):
                    found.setdefault(key.tobytes() + raw[a : b + length - 1], []).append((doc, a))
            sent, known = [], []
            for entry, places in found.items():
                # Equal stretches in larger documents repeat the smallest one here.
                least = min(places)[0]
                sent += [(entry[:8], doc, a, entry[8:]) for doc, a in places if doc == least]
                known += [(doc, a, a + len(entry) - 8) for doc, a in places if doc != least]
            keys = np.frombuffer(b"".join(s[0] for s in sent), dtype=np.uint64)
            bucket = bucket_of(keys, buckets)
            order = np.argsort(bucket, kind="stable")
            starts = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0))[: len(order)]
            rows = [
                (
                    int(bucket[part[0]]),
                    np.array([sent[i][1] for i in part], np.int64).tobytes(),
                    np.array([sent[i][2] for i in part], np.int64).tobytes(),
                    np.array([len(sent[i][3]) for i in part], np.int64).tobytes(),
                    b"".join(sent[i][3] for i in part),
                )
                for part in np.split(order, starts[1:])
                if len(part)
            ]
            if known:
                docs, first, end = np.array(known, dtype=np.int64).T
                rows.append((-1 - int(docs.min()), docs.tobytes(), first.tobytes(), (end - first).tobytes(), b""))
            found.clear()
            types = [pa.int64()] + [pa.binary()] * 4
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["bucket", "docs", "starts", "sizes", "data"],
            )

    def compare(bucket: tuple, rows: pa.Table) -> pa.Table:
        docs, starts, sizes = (_join(rows, name, np.int64) for name in ("docs", "starts", "sizes"))
        if bucket[0].as_py() < 0:
            return pa.table({"doc_id": docs, "start": starts, "end": starts + sizes})
        data, count = _join(rows, "data", np.uint8), sizes - length + 1
        inside, owner = _runs(count), np.repeat(np.arange(len(sizes)), count)
        number = equal_strings(data, np.repeat(np.cumsum(sizes) - sizes, count) + inside, length)
        least = np.full(number.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, number, docs[owner])
        gone = np.flatnonzero(least[number] < docs[owner])
        apart = (np.diff(gone) != 1) | (np.diff(owner[gone]) != 0)
        first, last = gone[np.append(True, apart)[: len(gone)]], gone[np.append(apart, True)[: len(gone)]]
        begin = starts[owner[first]]
        # Workers are used again by later tasks; what this one no longer needs goes back.
        pa.default_memory_pool().release_unused()
        return pa.table(
            {"doc_id": docs[owner[first]], "start": begin + inside[first], "end": begin + inside[last] + length}
        )

    packed = texts.mapInArrow(ship, "bucket long, docs binary, starts binary, sizes binary, data binary")
    return packed.groupBy("bucket").applyInArrow(compare, "doc_id long, start long, end long")


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Cut from each text what an earlier document already says.

    Returns per row: ``doc_id``, ``n_bytes``, ``spans`` (the removed runs of bytes) and
    ``kept`` (the remaining bytes). Texts are UTF-8 bytes, null is empty, and a text
    shorter than ``length`` loses nothing. Strings are judged on the input, not on what
    is left. Rows with a null ``doc_id`` come before no other row and after all, so
    they neither lose nor take anything; repeated rows under one ``doc_id`` are one
    document. Other columns are not read.
    """
    if docs.schema["doc_id"].dataType != LongType():  # a cast that changes nothing would still keep plans apart
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    texts = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data"))
    known = texts.where("doc_id is not null")
    # Texts equal to an earlier one go whole, and have nothing that the earlier one lacks.
    digests = stored(known.select("doc_id", F.unhex(F.sha2("data", 256)).alias("digest"), F.length("data").alias("size")), "text-digests")
    total = digests.agg(F.sum("size")).first()[0] or 0
    earliest = digests.groupBy("digest").agg(F.min("doc_id").alias("earliest"))
    copies = digests.join(earliest, "digest").where("doc_id > earliest").select("doc_id", "size").distinct()
    copies = stored(copies, "text-copies")

    keys = repeated_keys(known, length, 1 + total // BUCKET_BYTES).groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    wanted = stored(keys.join(copies, "doc_id", "left_anti"), "repeated-keys")
    spans = removed_spans(known.join(wanted, "doc_id").select("doc_id", "data", "keys"), length, 1 + total // SORTED_BYTES)
    whole = copies.where(F.col("size") >= length).select("doc_id", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end"))
    spans = spans.union(whole).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, kept = [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                raw, merged = text.as_py(), []
                for span in found.as_py() or ():
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(span)
                ends = [0, *(s["end"] for s in merged)]
                starts = [*(s["start"] for s in merged), len(raw)]
                runs.append(merged)
                kept.append(b"".join(raw[a:b] for a, b in zip(ends, starts, strict=True)))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            sizes = pa.array([len(t.as_buffer()) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(runs, pa.list_(span)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    # Both joins read ``known`` by ``doc_id``, so Spark moves the texts once for the two.
    found = known.join(spans, "doc_id", "left").select("doc_id", "data", "found")
    unnamed = texts.where("doc_id is null").select("doc_id", "data", F.lit(None).cast(found.schema["found"].dataType).alias("found"))
    return found.union(unnamed).mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    )
