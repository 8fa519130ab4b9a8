"""Exact k-means clusters of integer vectors, searched in Walsh-Hadamard coefficients.

The transform keeps squared distances, times the number of components.  Its
first coefficients hold the coarse shape of a vector, so adding up squared
coefficient differences from coarse to fine soon shows which centroids are
farther away than one whose distance is known.  All sums are integers, so
neither batches nor partitions change a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import materialize

SIZE = 64

#: Components are held within this bound, so that every squared distance fits 64 bits.
LARGEST = 1 << 27

#: From this component on, sums over coefficients need integers of any length.
_WIDE = 1 << 20

#: Coefficients up to which each step of a search goes.
STEPS = (4, 8, 16, 32, SIZE)


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, those of the coarsest patterns first."""
    out, width = vectors, 1
    while width < SIZE:
        pairs = out.reshape(len(out), -1, 2, width)
        out = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(out), SIZE)
        width *= 2
    return out[:, _COARSE_FIRST]


def _sign_changes(k: int) -> int:
    signs = [bin(k & i).count("1") & 1 for i in range(SIZE)]
    return sum(a != b for a, b in zip(signs, signs[1:]))


_COARSE_FIRST = sorted(range(SIZE), key=_sign_changes)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; the smaller number wins ties."""
    wide = max(np.abs(vectors).max(initial=0), np.abs(centroids).max()) >= _WIDE
    ours, theirs = (transform(m.astype(object if wide else np.int64)) for m in (vectors, centroids))

    def added(rows: np.ndarray, numbers: np.ndarray, start: int, stop: int) -> np.ndarray:
        apart = ours[rows, start:stop] - theirs[numbers, start:stop]
        return (apart * apart).sum(axis=1)

    every, k = np.arange(len(ours)), len(theirs)
    rows, numbers = np.repeat(every, k), np.tile(np.arange(k), len(ours))
    sums = added(rows, numbers, 0, STEPS[0])
    likely = np.argmin(sums.reshape(-1, k), axis=1)
    known = added(every, likely, 0, SIZE)
    for start, stop in zip(STEPS, STEPS[1:]):
        left = (sums <= known[rows]).astype(bool)
        rows, numbers, sums = rows[left], numbers[left], sums[left]
        sums = sums + added(rows, numbers, start, stop)
    best = known.copy()
    np.minimum.at(best, rows, sums)
    nearest_one = np.full(len(ours), k)
    ties = (sums == best[rows]).astype(bool)
    np.minimum.at(nearest_one, rows[ties], numbers[ties])
    return nearest_one, (best // SIZE).astype(np.int64)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)


def integer_vectors(table: DataFrame, values: str = "embedding", scale: int = 64) -> DataFrame:
    """``vec_id, vector`` of the rows whose vector has 64 finite components, each times ``scale`` and rounded down."""
    usable = F.expr(f"size({values}) = {SIZE} and forall({values}, x -> x is not null and abs(x) < double('infinity'))")
    whole = f"transform({values}, x -> int(greatest(least(floor({scale} * double(x)), {LARGEST}), -{LARGEST})))"
    return table.where(usable).select("vec_id", F.expr(whole).alias("vector"))


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` of every integer vector."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, distances = nearest(_matrix(batch), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(numbers, pa.int32()), pa.array(distances, pa.int64())],
                ["vec_id", "cluster", "distance"],
            )

    return vectors.mapInArrow(search, "vec_id long, cluster int, distance long")


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; one without vectors stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch)
            numbers, _ = nearest(matrix, centroids)
            found = np.unique(numbers)
            members = [matrix[numbers == number] for number in found]
            totals = np.array([rows.sum(axis=0, dtype=np.int64) for rows in members]).reshape(-1, SIZE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int32()), pa.array(list(map(len, members)), pa.int64()), pa.array(list(totals), pa.list_(pa.int64()))],
                ["cluster", "n", "total"],
            )

    parts = vectors.mapInArrow(sums, "cluster int, n long, total array<long>")
    wide = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(SIZE)]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *wide).collect():  # at most one row per centroid
        moved[row["cluster"]] = [int(row[f"t{i}"]) // row["n"] for i in range(SIZE)]
    return moved


def cluster(table: DataFrame, k: int = 16, rounds: int = 3, seed: str = "1") -> tuple[DataFrame, np.ndarray]:
    """Cluster the vectors of ``table`` (``vec_id, embedding``) around ``k`` centroids.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia`` for every
    vector with 64 finite components (rows with others are left out) and the
    final centroids.  The first centroids are the vectors with the smallest
    hash of seed and id; with fewer vectors there are fewer centroids, and an
    empty table gives no rows.  Rows that repeat an id each count.
    Components beyond ``LARGEST`` after scaling count as ``LARGEST``.
    """
    vectors = materialize(integer_vectors(table), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "vector").limit(k).select("vector").collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, SIZE)
    if not len(centroids):
        return vectors.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia"), centroids
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    found = materialize(assign(vectors, centroids), "clusters")
    sums = {row["cluster"]: row["total"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    own = F.element_at(F.array(*[F.lit(sums.get(i, 0)).cast("long") for i in range(len(centroids))]), F.col("cluster") + 1)
    return found.withColumns({"cluster_inertia": own, "inertia": F.lit(sum(sums.values())).cast("long")}), centroids
