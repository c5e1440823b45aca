"""Cluster vectors around centroids, skipping centroids that cannot be the nearest.

Two vectors are at least as far apart as their means and their deviations from the mean
tell. Centroids are sorted by mean. Each vector starts at the one next to its own mean
and looks outwards; once the means alone are too far apart, so are all further ones.
Where mean and deviation leave a chance, the distance is computed in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, dims: int = 64, scale: int = 64, column: str = "embedding") -> DataFrame:
    """Add ``values``: the components times ``scale``, rounded down.

    Rows without exactly ``dims`` components, all of them finite, are left out. Values are
    held within 2**31 / ``dims``, so that all sums of their squares fit into 64 bits.
    """
    most = float(2**31 // dims)
    x = F.col(column).cast("array<double>")
    fit = (F.size(x) == dims) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    # Only rows that fit are rounded.
    values = F.when(fit, F.transform(x, lambda v: F.floor(F.greatest(F.least(v * scale, F.lit(most)), F.lit(-most)))))
    return vectors.withColumn("values", values).where(F.col("values").isNotNull())


class CentroidSearch:
    """Nearest centroids of integer vectors; of equally near ones the first."""

    def __init__(self, centroids: np.ndarray):
        order = np.argsort(centroids.sum(axis=1), kind="stable")
        self.number, self.centroids = order, centroids[order]
        self.sums, self.deviations = self._moments(self.centroids)

    @staticmethod
    def _moments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sum of the components, and the deviation from their mean (times the root of their number)."""
        sums = vectors.sum(axis=1)
        return sums, np.sqrt(vectors.shape[1] * np.einsum("ij,ij->i", vectors, vectors) - sums**2)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Number of and squared distance to the nearest centroid, and how many distances that took."""
        count, dims = vectors.shape
        sums, deviations = self._moments(vectors)
        best = np.full(count, np.iinfo(np.int64).max)
        cluster = np.zeros(count, dtype=np.int64)
        right = np.searchsorted(self.sums, sums)
        left, computed = right - 1, 0
        active = np.arange(count)
        while len(active):
            # The next centroid on the side where the mean is nearer.
            l, r, own = left[active], right[active], sums[active]
            below = np.where(l >= 0, own - self.sums[np.maximum(l, 0)], np.inf)
            above = np.where(r < len(self.sums), self.sums[np.minimum(r, len(self.sums) - 1)] - own, np.inf)
            down = below <= above
            by_mean = np.where(down, below, above) ** 2
            # Rounding must not lose a centroid that is as near as the best.
            limit = dims * best[active].astype(float) * (1 + 1e-9)
            open_ = by_mean <= limit
            active, down, l, r = active[open_], down[open_], l[open_], r[open_]
            place = np.where(down, l, r)
            left[active[down]] -= 1
            right[active[~down]] += 1
            one, other = deviations[active], self.deviations[place]
            by_both = by_mean[open_] + (one - other) ** 2 - 1e-14 * (one + other) ** 2
            near = by_both <= limit[open_]
            rows, place = active[near], place[near]
            apart = vectors[rows] - self.centroids[place]
            distance, number = np.einsum("ij,ij->i", apart, apart), self.number[place]
            computed += len(rows)
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
            best[rows[better]], cluster[rows[better]] = distance[better], number[better]
        return cluster, best, computed


def _matrix(values: pa.Array, dims: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> list:
    """Size and component sums of each centroid's vectors; one row per centroid."""
    clusters, dims = centroids.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        sizes, sums = np.zeros(clusters, dtype=np.int64), np.zeros((clusters, dims), dtype=np.int64)
        for batch in batches:
            matrix = _matrix(batch.column(0), dims)
            cluster, _, _ = search.nearest(matrix)
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            sizes += np.bincount(cluster, minlength=clusters)
            if len(found):
                sums[found] += np.add.reduceat(matrix[order], starts)
        columns = [np.arange(clusters), sizes, *sums.T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    names = ["cluster", "size", *[f"x{i}" for i in range(dims)]]
    partial = vectors.select("values").mapInArrow(assign, ", ".join(f"{name} long" for name in names))
    return partial.groupBy("cluster").agg(*[F.sum(name).alias(name) for name in names[1:]]).where("size > 0").collect()


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids come first when hashed with ``seed``."""
    chosen = vectors.where("vec_id is not null").orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), "vec_id"), 256), "values")
    return np.array([row["values"] for row in chosen.select("values").limit(clusters).collect()], dtype=np.int64)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1, column: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to centroids that are moved ``rounds`` times to the middle of theirs.

    Vectors are compared as integers (see ``whole_vectors``; others take no part), so the
    result is the same on every cluster. Of equally near centroids the first wins. A
    centroid without vectors stays where it is. Returns ``vec_id``, ``cluster`` and
    ``distance`` (squared), and the centroids. Repeated rows count each time; rows with a
    null ``vec_id`` are assigned but never first centroids. There are fewer centroids if
    there are fewer vectors; an empty table gives no rows.

    Only the centroids and, in each round, their sums reach the driver.
    """
    vectors = whole_vectors(vectors, dims, scale, column).select(F.col("vec_id").cast("long"), "values")
    centroids = first_centroids(vectors, clusters, seed).reshape(-1, dims)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids
    for _ in range(rounds):
        moved = centroids.copy()
        for row in _sums(vectors, centroids):
            moved[row["cluster"]] = [row[f"x{i}"] // row["size"] for i in range(dims)]
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch in batches:
            cluster, distance, _ = search.nearest(_matrix(batch.column(1), dims))
            columns = [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def centroid_digests(centroids: np.ndarray) -> Column:
    """Map from a centroid's number to the SHA-256 of its components in decimal."""
    import hashlib

    digests = [hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest() for row in centroids]
    return F.create_map(*[F.lit(x) for pair in enumerate(digests) for x in pair]).cast("map<int,string>")
