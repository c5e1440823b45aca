"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

The top of the tree is fitted on a bounded sample; in large tables its leaves are split
further in tasks, each on a bounded sample of its own. Every row is indexed under its
leaf. A query walks the tree best bin first: a priority queue always opens the node that
may hold the closest leaf, so leaves come in the order of their closeness. How many
leaves a query visits is calibrated against the exact neighbours of a few queries among
all rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from roadpulse.llm.common import stored

SHELF_ROWS = 200_000  # rows, and queries, that one task compares; with 64 floats each, 51 MB of both
SLICE = (1_024, 4_096)  # queries and rows scored at once
ROUNDING = 1e-5  # more than scores in single precision are off
MOST_LEAVES = 50_000  # with vectors of 64 components, their centres take 26 MB
SUBTREE_ROWS = 20_000  # rows that the subtree below one leaf is fitted on


@dataclass
class Tree:
    """Nodes of a k-means tree, parents first: centres and the number of the parent."""

    centres: np.ndarray
    parents: list[int]
    children: list[list[int]] = field(init=False)
    leaf: list[int] = field(init=False)  # the leaves are numbered; -1 for inner nodes
    reach: np.ndarray = field(init=False)  # how far leaves below a node are from its centre at most

    def __post_init__(self):
        self.children = [[] for _ in self.parents]
        for node, parent in enumerate(self.parents[1:], 1):
            self.children[parent].append(node)
        self.leaf, self.leaves = [], 0
        for below in self.children:
            self.leaf.append(-1 if below else self.leaves)
            self.leaves += not below
        self.reach = np.zeros(len(self.parents))
        for node in range(len(self.parents) - 1, 0, -1):
            parent = self.parents[node]
            away = np.linalg.norm(self.centres[node] - self.centres[parent]) + self.reach[node]
            self.reach[parent] = max(self.reach[parent], away)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf reached by following the closest child from the root."""
        found, waiting = np.empty(len(vectors), dtype=np.int64), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                found[rows] = self.leaf[node]
            elif len(rows):
                closest = np.argmax(vectors[rows] @ self.centres[self.children[node]].T, axis=1)
                waiting += [(c, rows[closest == i]) for i, c in enumerate(self.children[node])]
        return found

    def walk(self, vector: np.ndarray) -> Iterator[int]:
        """All leaves, the one with the closest centre first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                # No leaf below a node is closer to a unit vector than this.
                bound = -(self.centres[self.children[node]] @ vector + self.reach[self.children[node]])
                for item in zip(bound.tolist(), self.children[node], strict=True):
                    heapq.heappush(queue, item)
            else:
                yield self.leaf[node]

    def below(self, of_leaves: np.ndarray) -> np.ndarray:
        """Sums over the leaves below each node."""
        total = np.array([int(of_leaves[leaf]) if leaf >= 0 else 0 for leaf in self.leaf])
        for node in range(len(total) - 1, 0, -1):
            total[self.parents[node]] += total[node]
        return total

    def closest(self, vector: np.ndarray, visits: int, least_rows: int, leaves: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The leaves that ``walk`` yields first: ``visits`` with rows, more if they hold fewer than ``least_rows``.

        ``leaves`` and ``rows`` tell how many leaves with rows, and rows, are below each node.
        Goes down level by level, which is faster than a queue where many leaves are visited.
        """

        def enough(closeness: np.ndarray) -> np.ndarray:
            order = np.argsort(-closeness, kind="stable")
            last = [np.searchsorted(np.cumsum(n[nodes][order]), least) for n, least in ((leaves, visits), (rows, least_rows))]
            return order[: max(last) + 1]

        nodes = np.zeros(1, dtype=np.int64)
        while True:
            close = self.centres[nodes] @ vector
            inner = [node for node in nodes.tolist() if self.children[node]]
            if not inner:
                return np.array(self.leaf)[nodes[enough(close)]]
            # All leaves below these nodes are at least this close; the others must be able to match that.
            sure = close - self.reach[nodes]
            kept = nodes[close + self.reach[nodes] >= sure[enough(sure)].min() - 1e-9]
            nodes = np.array([below for node in kept.tolist() for below in self.children[node] or [node] if leaves[below]])


def fit_tree(sample: np.ndarray, branches: int = 8, leaf_rows: int = 64, rounds: int = 8) -> Tree:
    """Split unit vectors by k-means until a node holds at most ``leaf_rows`` of them."""
    rng = np.random.default_rng(11)
    centres, parents, waiting = [np.zeros(sample.shape[1])], [-1], [(0, np.arange(len(sample)))]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) > max(leaf_rows, branches):
            own = sample[rows]
            middle = own[rng.choice(len(own), branches, replace=False)]
            for _ in range(rounds):
                closest = np.argmax(own @ middle.T, axis=1)
                for i in np.unique(closest):
                    total = own[closest == i].sum(axis=0)
                    middle[i] = total / (np.linalg.norm(total) or 1)
            closest = np.argmax(own @ middle.T, axis=1)
            found = np.unique(closest)
            if len(found) > 1:
                waiting += [(len(centres) + n, rows[closest == i]) for n, i in enumerate(found)]
                centres += list(middle[found])
                parents += [node] * len(found)
    return Tree(np.array(centres), parents)


def leaves_wanted(rows: int) -> int:
    """Leaves for a table: with twice the root, both their number and their rows grow slower than it."""
    return min(2 * math.isqrt(rows), MOST_LEAVES)


def deepened(tree: Tree, sample: np.ndarray, vectors: DataFrame, total: int) -> Tree:
    """Split leaves of ``tree`` that are too few for the ``total`` rows of ``vectors``.

    ``sample`` tells how the rows are spread over the leaves. Each subtree is fitted in a
    task of its own; their centres come to the driver, about ``MOST_LEAVES`` of them.
    """
    wanted = leaves_wanted(total)
    parts = np.bincount(tree.assign(sample), minlength=tree.leaves) * wanted // len(sample)
    if parts.max() < 2:
        return tree

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                batch = batch.assign(leaf=tree.assign(_unit(_matrix(batch["embedding"]))))
                yield batch[parts[batch["leaf"]] > 1]

    def split(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        below = fit_tree(_unit(_matrix(rows["embedding"])), leaf_rows=len(rows) // int(parts[key[0]]))
        nodes = pd.DataFrame({"leaf": key[0], "node": range(len(below.parents)), "parent": below.parents})
        return nodes.assign(centre=list(below.centres))

    draw = F.xxhash64(F.lit("subtree"), "vec_id")
    some = vectors.where(F.pmod(draw, F.lit(total)) < 64 * wanted).select("vec_id", "embedding")
    placed = some.mapInPandas(place, "vec_id long, embedding array<double>, leaf long")
    bounded = placed.withColumn("n", F.row_number().over(W.partitionBy("leaf").orderBy(draw))).where(F.col("n") <= SUBTREE_ROWS)
    nodes = bounded.groupBy("leaf").applyInPandas(split, "leaf long, node long, parent long, centre array<double>").collect()

    centres, parents = list(tree.centres), list(tree.parents)
    at = {(leaf, 0): node for node, leaf in enumerate(tree.leaf) if leaf >= 0}
    for row in sorted(nodes, key=lambda r: (r["leaf"], r["node"])):
        if row["node"]:
            at[row["leaf"], row["node"]] = len(centres)
            centres.append(np.array(row["centre"]))
            parents.append(at[row["leaf"], row["parent"]])
    return Tree(np.array(centres), parents)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64)


def _flat(table: pa.Table) -> np.ndarray:
    """The vectors of an Arrow table, one per row."""
    return np.concatenate([part.flatten().to_numpy() for part in table.column("embedding").chunks]).reshape(table.num_rows, -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that very large or small components neither overflow nor vanish.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _closest(query_ids, queries: np.ndarray, ids, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows closest to each query, the query's own left out, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors, found = np.asarray(ids)[order], vectors[order], []
    for start in range(0, len(queries), 256):
        part = np.asarray(query_ids)[start : start + 256]
        score = queries[start : start + 256] @ vectors.T
        score[part[:, None] == ids[None, :]] = -np.inf
        if k + 8 < score.shape[1]:
            # Rows at the k-th score or, for rounding, just below it; the rest can't be among the k.
            least = np.partition(score, -k, axis=1)[:, -k][:, None] - 1e-12
        else:
            least = np.full((len(part), 1), -2.0)
        row, at = np.nonzero((score >= least) & np.isfinite(score))
        found.append(pd.DataFrame({"query_id": part[row], "vec_id": ids[at], "score": score[row, at]}))
    every = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    every = every.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return every.groupby("query_id").head(k)


def _search_leaves(query_ids, queries, wanted, ids, vectors, leaves, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` closest rows for each query among the leaves it wants.

    ``wanted`` holds a bit for each leaf, the first of them leaf 0. Rows are scored in single
    precision; those that may be among the ``k`` are scored again in double precision.
    """
    order = np.argsort(leaves, kind="stable")
    ids, vectors, leaves = ids[order], vectors[order], leaves[order]
    rough = np.empty(vectors.shape, dtype=np.float32)
    for start in range(0, len(rough), SLICE[1]):
        rough[start : start + SLICE[1]] = _unit(vectors[start : start + SLICE[1]].astype(np.float64))
    edges = np.append(np.flatnonzero(np.diff(leaves, prepend=-1)), len(leaves)).tolist()
    slices = [(a, min(a + SLICE[1], end)) for begin, end in zip(edges, edges[1:]) for a in range(begin, end, SLICE[1])]
    for start in range(0, len(queries), SLICE[0]):
        own = query_ids[start : start + SLICE[0]]
        exact = _unit(queries[start : start + SLICE[0]].astype(np.float64))
        single, asks = exact.astype(np.float32), np.unpackbits(wanted[start : start + SLICE[0]], axis=1).astype(bool)
        best, best_ids = np.full((len(own), k), -np.inf), np.zeros((len(own), k), dtype=np.int64)
        for begin, end in slices:
            asking = np.flatnonzero(asks[:, leaves[begin]])
            if not len(asking):
                continue
            score = single[asking] @ rough[begin:end].T
            least = best[asking, -1]
            new = np.isinf(least)
            if new.any() and end - begin > k + 1:
                # One more than k, as the query itself may be there.
                least[new] = np.partition(score[new], -k - 1, axis=1)[:, -k - 1]
            row, at = np.nonzero(score >= (least - ROUNDING).astype(np.float32)[:, None])
            row, at = asking[row], at + begin
            other = own[row] != ids[at]
            row, at = row[other], at[other]
            if not len(row):
                continue
            found = np.concatenate(
                [
                    np.einsum("ij,ij->i", exact[row[a : a + SLICE[1]]], _unit(vectors[at[a : a + SLICE[1]]].astype(np.float64)))
                    for a in range(0, len(row), SLICE[1])
                ]
            )
            changed = np.unique(row)
            whose = np.concatenate([np.repeat(changed, k), row])
            scores, those = np.concatenate([best[changed].ravel(), found]), np.concatenate([best_ids[changed].ravel(), ids[at]])
            order = np.lexsort((those, -scores, whose))
            first = np.searchsorted(whose[order], changed)
            top = order[first[:, None] + np.arange(k)]
            best[changed], best_ids[changed] = scores[top], those[top]
        row, rank = np.nonzero(np.isfinite(best))
        yield pd.DataFrame({"query_id": own[row], "vec_id": best_ids[row, rank], "score": best[row, rank]})


NEIGHBOURS = "query_id long, vec_id long, score double"


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    rows: DataFrame,
    is_query: Column,
    k: int = 5,
    recall: float = 0.98,
    sample_rows: int = 20_000,
    calibration_queries: int = 200,
) -> DataFrame:
    """The ``k`` nearest rows found for each query row, by cosine in double precision.

    ``rows`` holds ``vec_id`` and ``embedding``; ``is_query`` chooses the queries.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties going to the
    smaller ``vec_id``. A row is no neighbour of its own ``vec_id``. Unusable vectors,
    rows with a null ``vec_id`` and vectors of another length than most of the sample
    take no part; repeated rows count once. An empty table gives no rows. The top of the
    tree is fitted on ``sample_rows`` rows at most, and all rows are indexed and searched.
    """
    # Floats stay as they are, which takes half the room.
    kind = "array<float>" if rows.schema["embedding"].dataType in (ArrayType(FloatType()), ArrayType(FloatType(), False)) else "array<double>"
    valid = (
        rows.where(is_query.isNotNull() & F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding"), is_query.alias("is_query"))
    )
    sample = valid.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("embedding").toPandas()["embedding"]
    if not len(sample):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = int(sample.map(len).mode()[0])
    valid, sample = valid.where(F.size("embedding") == length), _unit(_matrix(sample[sample.map(len) == length]))
    total = valid.count()
    tree = deepened(fit_tree(sample), sample, valid, total)

    # Of equal vectors only those with the smallest ids can be among the k nearest.
    copy = F.row_number().over(W.partitionBy("embedding").orderBy("vec_id"))
    distinct = valid.dropDuplicates(["vec_id", "embedding"]).withColumn("copy", copy).where(F.col("copy") <= k + 1)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.assign(_unit(_matrix(batch["embedding"]))))

    index = stored(
        distinct.select("vec_id", "embedding").mapInPandas(assign, f"vec_id long, embedding {kind}, leaf long"),
        "vector-index",
    )
    # At most one row per leaf of the tree.
    held = {row["leaf"]: row["count"] for row in index.groupBy("leaf").count().collect()}
    queries = stored(
        valid.where("is_query").dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), "embedding"), "asking-vectors"
    )
    visits = _calibrate(index, queries, tree, k, recall, calibration_queries)

    # Leaves next to each other stand on a shelf. A query goes once to each shelf that has leaves it visits.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    shelves = _shelves(held, min(SHELF_ROWS, -(-sum(held.values()) // (2 * cores))))

    rows_in = np.array([held.get(leaf, 0) for leaf in range(tree.leaves)])
    leaves_below, rows_below = tree.below(rows_in > 0), tree.below(rows_in)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                chosen = np.zeros((len(part), tree.leaves), dtype=bool)
                for own, vector in zip(chosen, _unit(_matrix(part["embedding"])), strict=True):
                    own[tree.closest(vector, visits, k + 1, leaves_below, rows_below)] = True
                for shelf, (first, last) in enumerate(shelves):
                    there = chosen[:, first : last + 1]
                    some = there.any(axis=1)
                    if some.any():
                        bits = [b.tobytes() for b in np.packbits(there[some], axis=1)]
                        yield pd.DataFrame({"query_id": part["query_id"][some], "shelf": shelf, "leaves": bits})

    # Choosing leaves takes long for the size of the rows, so they are spread over all cores.
    visited = stored(
        queries.repartition(max(cores, total // 100_000)).mapInPandas(choose, "query_id long, shelf long, leaves binary"),
        "vector-queries",
    )
    asked = {row["shelf"]: row["count"] for row in visited.groupBy("shelf").count().collect()}
    # A shelf with many queries, or one leaf with many rows, is compared in blocks of both.
    blocks = lambda n: -(-n // SHELF_ROWS)
    grid = rows.sparkSession.createDataFrame(
        [
            (shelf, leaf, leaf - first, blocks(held[first]), blocks(asked[shelf]))
            for shelf, (first, last) in enumerate(shelves)
            if shelf in asked
            for leaf in range(first, last + 1)
        ],
        "shelf long, leaf long, place long, row_blocks long, query_blocks long",
    )
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)).alias(f"{blocks}_at")
    places = ["shelf", "row_blocks_at", "query_blocks_at"]
    left = visited.join(F.broadcast(grid.where("place = 0")), "shelf").join(queries, "query_id").select(
        "query_id", "embedding", "leaves", "shelf", F.pmod(F.xxhash64("query_id"), "query_blocks").alias("query_blocks_at"), every("row_blocks")
    )
    right = index.join(F.broadcast(grid), "leaf").select(
        "vec_id", "embedding", "place", "shelf", F.pmod(F.xxhash64("vec_id"), "row_blocks").alias("row_blocks_at"), every("query_blocks")
    )

    def compare(asking: pa.Table, there: pa.Table) -> pa.Table:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if asking.num_rows and there.num_rows:
            wanted = np.frombuffer(b"".join(asking.column("leaves").to_pylist()), dtype=np.uint8).reshape(asking.num_rows, -1)
            number = lambda table, name: table.column(name).to_numpy()
            found = _search_leaves(
                number(asking, "query_id"), _flat(asking), wanted, number(there, "vec_id"), _flat(there), number(there, "place"), k
            )
        return pa.Table.from_pandas(
            pd.concat(found), pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]), preserve_index=False
        )

    found = left.groupBy(*places).cogroup(right.groupBy(*places)).applyInArrow(compare, NEIGHBOURS)
    return _best(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _shelves(held: dict[int, int], most: int) -> list[tuple[int, int]]:
    """First and last leaf of each shelf: at most ``most`` rows, or a single leaf."""
    shelves, rows = [], 0
    for leaf, count in sorted(held.items()):
        if shelves and rows + count <= most:
            shelves[-1], rows = (shelves[-1][0], leaf), rows + count
        else:
            shelves.append((leaf, leaf))
            rows = count
    return shelves


def _calibrate(index: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float, most: int) -> int:
    """Leaves to visit so that ``recall`` of the exact neighbours lie in them.

    The neighbours of at most ``most`` queries are found among all indexed rows.
    """
    some = queries.orderBy(F.xxhash64("query_id")).limit(most).toPandas()
    if not len(some):
        return 1
    ids, vectors = some["query_id"].to_numpy(), _unit(_matrix(some["embedding"]))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _closest(ids, vectors, batch["vec_id"], _unit(_matrix(batch["embedding"])), k)

    exact = _best(index.select("vec_id", "embedding").mapInPandas(search, NEIGHBOURS), k)
    truth = exact.join(index.select("vec_id", "leaf").dropDuplicates(["vec_id"]), "vec_id").select("query_id", "leaf").collect()
    place = {i: {leaf: n for n, leaf in enumerate(tree.walk(v), 1)} for i, v in zip(ids.tolist(), vectors, strict=True)}
    needed = sorted(place[row["query_id"]][row["leaf"]] for row in truth)
    return needed[min(int(recall * len(needed)), len(needed) - 1)] if needed else 1
