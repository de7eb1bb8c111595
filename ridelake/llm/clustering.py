"""Exact k-means on integer vectors: centroids are ruled out by a few coarse
Walsh-Hadamard coefficients before all of them are compared."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.scratch import Scratch

COMPONENTS = 64
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Coefficients compared so far when centroids are ruled out, coarsest first.
STEPS = (0, 8, 16, 32, COMPONENTS)
#: Integers up to this size keep all sums of 64 squared differences of coefficients exact in a double.
EXACT = 1 << 16


def _walsh() -> np.ndarray:
    """The Walsh-Hadamard matrix, its rows in order of their changes of sign."""
    h = np.ones((1, 1))
    while len(h) < COMPONENTS:
        h = np.block([[h, h], [h, -h]])
    return h[np.argsort((np.diff(h) != 0).sum(axis=1))]


WALSH = _walsh()


def transform(points: np.ndarray) -> np.ndarray:
    """Coefficients of integer vectors, exact: as doubles if they are small, else as Python integers."""
    small = not points.size or max(points.max(), -points.min()) <= EXACT
    return points.astype(np.float64) @ WALSH.T if small else points.astype(object) @ WALSH.astype(int).astype(object).T


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the nearest centroid of each vector, the
    smaller number on ties.

    Squared differences of all coefficients add up to COMPONENTS times the
    squared distance, those of the first few to no more. The centroid that is
    nearest by these is measured in full; others go once they are farther."""
    a, b = transform(points), transform(centroids)
    if a.dtype != b.dtype:
        a, b = (x if x.dtype == object else x.astype(np.int64).astype(object) for x in (a, b))
    first, coarse = b[:, :STEPS[1]], a[:, :STEPS[1]]
    so_far = (coarse ** 2).sum(axis=1)[:, None] + (first ** 2).sum(axis=1) - 2 * (coarse @ first.T)
    bound = ((a - b[np.argmin(so_far, axis=1)]) ** 2).sum(axis=1)
    row, centroid = np.nonzero(so_far <= bound[:, None])
    total = so_far[row, centroid]
    for start, end in zip(STEPS[1:], STEPS[2:]):
        total = total + ((a[row, start:end] - b[centroid, start:end]) ** 2).sum(axis=1)
        near = np.flatnonzero(total <= bound[row])
        row, centroid, total = row[near], centroid[near], total[near]
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(total, starts) if len(starts) else total
    found = np.flatnonzero(total == least[row])
    found = found[np.flatnonzero(np.diff(row[found], prepend=-1))]
    return centroid[found], least // COMPONENTS


def _points(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)


def _sums(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            points = _points(batch.column("point"))
            cluster, _ = nearest(points, centroids)
            count += np.bincount(cluster, minlength=len(count))
            np.add.at(total, cluster, points)
        yield pa.RecordBatch.from_pydict({"cluster": np.repeat(np.arange(len(count), dtype=np.int32), COMPONENTS),
                                          "component": np.tile(np.arange(COMPONENTS, dtype=np.int32), len(count)),
                                          "vectors": np.repeat(count, COMPONENTS), "total": total.ravel()})

    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_points(batch.column("point")), centroids)
            kept = [batch.column(i) for i in range(batch.num_columns) if batch.schema.names[i] != "point"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(cluster, pa.int32()), pa.array(distance.astype(np.int64))],
                                             names=[*(n for n in batch.schema.names if n != "point"), "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: str, key: str = "vec_id",
                    vector: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """(members, centroids) of k-means in integers.

    Vectors with exactly 64 components, all of them finite, take part; others
    are left out, NULL ones too. A component x counts as floor(256 * x). The first centroids are
    the vectors with the smallest SHA-256 of ``seed`` and their key, a colon between;
    NULL keys count as empty text, and equal hashes go by their vectors.
    Each round assigns every vector, then moves each centroid to the floor of
    its vectors' mean; one without vectors stays. Vectors are then assigned
    once more.

    ``members``: ``key``, cluster, distance (squared), a row for each vector,
    repeated rows too. ``centroids``: cluster and point, at most ``clusters`` rows.
    Both are empty if no vector takes part. Components of 2^27 and above
    in size can give distances that a long can't hold: these fail.

    Only centroids and sums of their vectors pass through Spark's driver.
    """
    scratch = Scratch(vectors.sparkSession)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    points = scratch.store(vectors.where((F.size(vector) == COMPONENTS) & finite).select(
        F.col(key), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("point")))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    chosen = points.select(digest.alias("digest"), "point").orderBy("digest", "point").limit(clusters).collect()
    centroids = np.array([r.point for r in chosen], dtype=np.int64).reshape(-1, COMPONENTS)
    for _ in range(rounds if chosen else 0):
        sums = points.select("point").mapInArrow(_sums(centroids), "cluster int, component int, vectors bigint, total bigint") \
            .groupBy("cluster", "component").agg(F.sum("vectors").alias("vectors"), F.sum("total").alias("total"))
        for r in sums.where("vectors > 0").collect():
            centroids[r.cluster, r.component] = r.total // r.vectors
    made = vectors.sparkSession.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, point array<bigint>")
    kind = points.schema[key].dataType.simpleString()
    return scratch.store(points.mapInArrow(_assign(centroids), f"`{key}` {kind}, cluster int, distance bigint")), made
