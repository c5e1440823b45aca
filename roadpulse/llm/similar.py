"""Exact self-join of texts by the Jaccard similarity of their word n-grams.

Follows the token-group matrix: similar texts are first gathered into groups, every
group is described by the union of its members' tokens, and a text is compared with
the members of another group only if its overlap with that union allows a link.

Tokens are hashed n-grams. All texts order their tokens alike, those known to be
common last, and only the head of that order is indexed: two texts that reach the
similarity share a token among their heads. Which tokens count as common changes the
work, never the result. Texts with the same tokens are handled once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.llm.common import stored, text_or_empty, with_totals
from roadpulse.llm.components import connected_components
from roadpulse.llm.hashing import WordHasher, mixed

SPACES = (0x20, *range(0x09, 0x0E))
IN_WORD = np.array([b not in SPACES for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])

COMMON_TEXTS = 32  # texts that must share a token for it to count as common
MOST_COMMON = 250_000  # common tokens sent to every task, 2 MB
GROUPING_ROUNDS = 2
BUCKET_TOKENS = 1_000_000
MOST_BROADCAST = 500_000  # places of sets looked up without moving the texts, about 50 MB
OPEN_ROWS = 1_000  # members of a group, or texts compared with it, in one task
BLOCK = ("group", "asking_block", "member_block")


class Shingler:
    """Distinct word n-grams of a text as sorted 64-bit hashes."""

    def __init__(self, words: int):
        self.size, self.hasher = words, WordHasher(IN_WORD, LOWER)

    def tokens(self, text: str) -> np.ndarray:
        """A text with fewer words than ``words`` is one n-gram; without words it has none."""
        words = self.hasher.words(text)
        size = min(self.size, len(words)) or 1
        total = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
        for i in range(size):
            total = (total + words[i : len(words) - size + 1 + i]) * np.uint64(0xA0761D6478BD642F + 2 * size)
        return np.unique(mixed(total))


def set_id(tokens: np.ndarray) -> int:
    """One number for a set of tokens."""
    return int(mixed(np.array([mixed(tokens ^ np.uint64(len(tokens))).sum(dtype=np.uint64)]))[0].astype(np.int64))


def _needed(own: Column, low: Column, high: Column, share: float) -> Column:
    """Head tokens that a text of ``own`` tokens shares at least with one of ``low`` to ``high``."""
    low, high = F.greatest(low, own * share), F.least(high, own / share)
    overlap = lambda other: (own + other) * (share / (1 + share))
    return F.least(overlap(low) - own * share, overlap(high) - high * share) - 1e-6


def similar_components(docs: DataFrame, similarity: float = 0.75, words: int = 5) -> DataFrame:
    """Link texts of ``docs`` whose n-gram sets reach ``similarity`` and find the components.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links. Null, empty and blank
    texts have no n-grams and are linked with nothing. Repeated rows come out
    repeatedly; a null ``doc_id`` is never the smallest. Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    sketches = stored(_sketches(texts, words), "shingle-sets")
    common = np.sort(
        np.array(
            [
                row["token"]
                for row in sketches.select(F.explode("common").alias("c"))
                .groupBy("c.token")
                .agg(F.sum("c.texts").alias("texts"))
                .where(F.col("texts") >= COMMON_TEXTS)
                .orderBy(F.desc("texts"), "token")
                .limit(MOST_COMMON)
                .collect()
            ],
            dtype=np.int64,
        ).view(np.uint64)
    )
    total = sketches.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 1 << math.ceil(math.log2(1 + total * (1 - similarity) / BUCKET_TOKENS))
    shared = stored(_shared_heads(texts, words, similarity, common, buckets), "shared-tokens")

    sets = sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"))
    sets = stored(sets.join(shared.select("set_id").distinct(), "set_id"), "sharing-sets")

    def compare(asked: DataFrame, groups: DataFrame, purpose: str) -> DataFrame:
        asked, members = _blocks(stored(asked.distinct(), "asked-groups"), groups)
        place = lambda rows, asks: rows.select("set_id", F.struct(F.lit(asks).alias("asks"), *BLOCK).alias("place"))
        places = place(asked, True).union(place(members, False)).groupBy("set_id").agg(F.collect_list("place").alias("places"))
        wanted = stored(places.join(sets.select("set_id", "doc_id"), "set_id"), "compared-sets")
        return stored(_open(_token_sets(texts, wanted, words), similarity), purpose)

    # Grouping: each text asks the largest group that holds many of its head tokens. What is
    # missed here only makes more work for the matrix.
    one = F.struct(F.lit(1).cast("long").alias("members"), F.col("set_id").alias("group"), F.col("size").alias("low"), F.col("size").alias("high"))
    links, groups = None, sets.select("set_id", "size", one.alias("own"))
    for _ in range(GROUPING_ROUNDS):
        entries = shared.join(groups, "set_id")
        leaders = entries.groupBy("token").agg(F.max("own").alias("leader"))
        votes = (
            entries.join(leaders, "token")
            .where(F.col("own.group") != F.col("leader.group"))
            .groupBy("set_id", "size", "leader")
            .count()
            .where(F.col("count") >= F.col("size") * (1 - similarity) / 4)
        )
        best = votes.groupBy("set_id").agg(F.max(F.struct("count", "leader")).alias("best"))
        found = compare(best.select("set_id", "best.leader.group", "best.leader.members"), groups, "group-links")
        links = found if links is None else links.union(found)
        grouped = connected_components(links).withColumnRenamed("node", "set_id")
        placed = sets.join(grouped, "set_id", "left").select("set_id", "size", F.coalesce("component", "set_id").alias("group"))
        about = {"members": (F.count("*"), F.sum), "low": (F.min("size"), F.min), "high": (F.max("size"), F.max)}
        described = with_totals(stored(placed, "grouped-sets"), "group", "set_id", about)
        groups = stored(described.select("set_id", "size", F.struct("members", "group", "low", "high").alias("own")), "groups")

    # The matrix: which tokens the members of each group have among their heads.
    entries = shared.join(groups, "set_id")
    matrix = entries.select("token", F.col("own").alias("other")).distinct()
    several = matrix.groupBy("token").count().where("count > 1").select("token")
    # The text of the smaller group asks the larger one.
    asking = entries.join(several, "token")
    overlap = (
        asking.join(matrix.join(several, "token"), "token")
        .where(F.col("own") < F.col("other"))
        .groupBy("set_id", "size", "other")
        .count()
        .select("set_id", "size", "count", "other.*")
    )
    qualified = overlap.where(
        (F.col("count") >= _needed(F.col("size"), F.col("low"), F.col("high"), similarity))
        & (F.col("low") <= F.col("size") / similarity + 1e-6)
        & (F.col("high") >= F.col("size") * similarity - 1e-6)
    )
    second = compare(qualified.select("set_id", "group", "members"), groups, "links-between-groups")
    joined = connected_components(links.union(second))

    labelled = sketches.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")
    )
    linked = labelled.where("n_shingles > 0")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = labelled.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.join(smallest, "component").select("doc_id", "n_shingles", "component_id").union(alone)


def _sketches(texts: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` of each text.

    The first row of every batch also holds the tokens that several of its texts share.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            sizes, ids, found = [], [], {}
            for text in batch.column(1):
                tokens = shingler.tokens(text.as_py())
                sizes.append(len(tokens))
                ids.append(set_id(tokens))
                found[ids[-1]] = tokens
            tokens, texts_with = np.unique(np.concatenate([np.empty(0, np.uint64), *found.values()]), return_counts=True)
            often = texts_with > 2
            common = pa.StructArray.from_arrays(
                [pa.array(tokens[often].view(np.int64)), pa.array(texts_with[often])], names=["token", "texts"]
            )
            ends = np.full(len(ids) + 1, len(common), dtype=np.int32)
            ends[0] = 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(ids, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), common),
                ],
                names=["doc_id", "n_shingles", "set_id", "common"],
            )

    schema = "doc_id long, n_shingles long, set_id long, common array<struct<token:long,texts:long>>"
    return texts.mapInArrow(sketch, schema)


def _shared_heads(texts: DataFrame, words: int, share: float, common: np.ndarray, buckets: int) -> DataFrame:
    """Head tokens that more than one set has: ``token``, ``set_id``.

    Tokens travel packed, one row per batch and range of tokens. Common tokens stay
    with their batch and are passed on as they are, so that no task gathers them.
    """
    packed = "bucket long, tokens binary, sets binary"

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            found = {}
            for text in batch.column(1):
                tokens = shingler.tokens(text.as_py())
                if len(tokens):
                    head = len(tokens) - math.ceil(share * len(tokens) - 1e-9) + 1
                    late = np.zeros(len(tokens), dtype=bool)
                    if len(common):
                        late = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens
                    found[set_id(tokens)] = np.concatenate([tokens[~late], tokens[late]])[:head]
            if not found:
                continue
            tokens = np.concatenate(list(found.values()))
            sets = np.repeat(np.array(list(found), dtype=np.int64), [len(t) for t in found.values()])
            # Heads hold the least tokens, so they are mixed again to fill all buckets alike.
            bucket = (mixed(tokens) >> np.uint64(64 - 20)).astype(np.int64) * buckets >> 20
            if len(common):
                late = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens
                bucket[late] = -1 - abs(int(sets[tokens.argmin()]) % 2**40)
            # Still by set, so that its number stands in runs and takes little room.
            order = np.argsort(bucket, kind="stable")
            bucket, tokens, sets = bucket[order], tokens[order], sets[order]
            starts = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1))
            ends = np.append(starts[1:], len(bucket))
            cut = lambda values: [values[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[starts]), pa.array(cut(tokens), pa.binary()), pa.array(cut(sets), pa.binary())],
                names=["bucket", "tokens", "sets"],
            )

    def match(key: tuple, rows: pa.Table) -> pa.Table:
        joined = lambda name: np.frombuffer(b"".join(rows.column(name).to_pylist()), dtype=np.int64)
        tokens, sets = joined("tokens"), joined("sets")
        if key[0].as_py() >= 0:
            order = np.lexsort((sets, tokens))
            tokens, sets = tokens[order], sets[order]
            new = np.append(True, (tokens[1:] != tokens[:-1]) | (sets[1:] != sets[:-1]))
            tokens, sets = tokens[new], sets[new]
            same = tokens[1:] == tokens[:-1]
            several = np.append(same, False) | np.append(False, same)
            tokens, sets = tokens[several], sets[several]
        return pa.table({"token": tokens, "set_id": sets})

    found = texts.mapInArrow(heads, packed).groupBy("bucket").applyInArrow(match, "token long, set_id long")
    # A common token may come from several batches with the same set.
    return found.distinct()


def _token_sets(texts: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """The tokens of each set in ``sets``, packed, from the text of its ``doc_id``.

    They take more room than the texts, so they are made with the ``places`` they go to
    and shuffled once.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            tokens = [shingler.tokens(text.as_py()) for text in batch.column(1)]
            keep = [i for i, (t, wanted) in enumerate(zip(tokens, batch.column(0).to_pylist(), strict=True)) if set_id(t) == wanted]
            at = pa.array(keep, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), pa.array([tokens[i].tobytes() for i in keep], pa.binary()), batch.column(2).take(at)],
                names=["set_id", "tokens", "places"],
            )

    few = (sets.agg(F.sum(F.size("places"))).first()[0] or 0) <= MOST_BROADCAST
    sets = sets.select("set_id", "places", F.col("doc_id").alias("of"))
    chosen = texts.join(F.broadcast(sets) if few else sets, F.col("doc_id").eqNullSafe(F.col("of"))).select("set_id", "text", "places")
    # Rows repeated under one doc_id may give a set twice.
    return chosen.mapInArrow(tokenize, StructType().add("set_id", "long").add("tokens", "binary").add(chosen.schema["places"]))


def _blocks(asked: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts that ask and the members of the groups they ask, dealt to blocks of both.

    ``asked`` holds (``set_id``, ``group``, ``members``), ``groups`` each text's ``own``
    group. Every asking text meets every member of its group in one block, given by
    ``BLOCK``. Members are looked up by their block, never by the group alone.
    """
    blocks = lambda count: F.ceil(F.col(count) / OPEN_ROWS)
    place = lambda count: F.pmod(F.xxhash64("set_id"), blocks(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), blocks(count) - 1))
    asked = with_totals(asked, "group", "set_id", {"asking": (F.count("*"), F.sum)})
    left = asked.select("set_id", "group", place("asking").alias("asking_block"), every("members").alias("member_block"))
    wanted = asked.select("group", "members", "asking").distinct().select("group", "asking", every("members").alias("member_block"))
    members = groups.select("set_id", "own.*").select("set_id", "group", place("members").alias("member_block"))
    right = members.join(wanted, ["group", "member_block"]).select("set_id", "group", every("asking").alias("asking_block"), "member_block")
    return left, right


def _open(tokens: DataFrame, similarity: float) -> DataFrame:
    """Compare the texts that ask with the members in their block: links ``u``, ``v``."""

    def compare(rows: pa.Table) -> pa.Table:
        links, asks = ([], []), rows.column("asks")
        asking, there = rows.filter(asks), rows.filter(pc.invert(asks))
        if asking.num_rows and there.num_rows:
            sets = [np.frombuffer(t, dtype=np.uint64) for t in there.column("tokens").to_pylist()]
            ids, sizes = np.array(there.column("set_id")), np.array([len(s) for s in sets])
            flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(flat, kind="stable")
            flat, owner = flat[order], owner[order]
            for own, raw in zip(asking.column("set_id").to_pylist(), asking.column("tokens").to_pylist(), strict=True):
                mine = np.frombuffer(raw, dtype=np.uint64)
                begin, end = np.searchsorted(flat, mine), np.searchsorted(flat, mine, side="right")
                count = end - begin
                at = np.repeat(end - np.cumsum(count), count) + np.arange(count.sum())
                both = np.bincount(owner[at], minlength=len(sets))
                linked = np.flatnonzero((both >= similarity * (len(mine) + sizes - both) - 1e-9) & (ids != own))
                # The group is connected, so one link joins the text to all of it.
                if len(linked):
                    links[0].append(own)
                    links[1].append(int(ids[linked[0]]))
        return pa.table({"u": pa.array(links[0], pa.int64()), "v": pa.array(links[1], pa.int64())})

    rows = tokens.select("set_id", "tokens", F.explode("places").alias("place")).select("set_id", "tokens", "place.*")
    return rows.groupBy(*BLOCK).applyInArrow(compare, "u long, v long")
