"""A uniform shuffle of a table into shards of exact sizes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ridelake.llm.scratch import Scratch

#: Bits of monotonically_increasing_id that number the rows of a partition.
ROW_BITS = 33


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each partition sends to each shard in a uniform shuffle.

    Shard sizes differ by one at most. Given what earlier partitions took, a
    partition's row is a draw without replacement from the places left, that
    is a multivariate hypergeometric one.
    """
    random = np.random.default_rng(seed)
    total = sum(rows)
    left = np.array([total // shards + (s < total % shards) for s in range(shards)], dtype=np.int64)
    matrix = np.zeros((len(rows), shards), dtype=np.int64)
    for p, n in enumerate(rows):
        matrix[p] = _draw(random, left, n)
        left -= matrix[p]
    return matrix


def _draw(random: np.random.Generator, left: np.ndarray, n: int) -> np.ndarray:
    """Draw ``n`` of the places ``left`` in the shards, without replacement."""
    ends = np.cumsum(left)
    if ends[-1] < 1_000_000_000:  # as far as numpy's generator goes
        return random.multivariate_hypergeometric(left, n)
    places = np.zeros(0, dtype=np.int64)
    while len(places) < n:
        places = np.unique(np.append(places, random.integers(ends[-1], size=n - len(places))))
    return np.bincount(np.searchsorted(ends, places, side="right"), minlength=len(left))


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """All columns of ``rows`` with ``shard`` (0 to shards - 1) and ``slot``, the
    place in the shard, gapless from 0. Every order of all rows is as likely.

    The rows are written first, each with its partition and its number there.
    All choices follow from these, so a task that is repeated, or that reads
    the files in other portions after executors came or went, makes them
    again. Equal rows are shuffled one by one, and an empty table gives an
    empty one.

    The number of rows that each partition sends to each shard is drawn first.
    Each partition deals its rows out by a random order of that many shard
    labels. In a shard, rows get random keys; ranges of the keys go to
    different tasks, which order them, and the sizes of the ranges before give
    the slots.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = rows.sparkSession
    made = ["shard", "slot"]
    stored = Scratch(spark).store(rows.drop(*made).withColumn("__row", F.monotonically_increasing_id()))
    sizes = {r.p: r["count"] for r in stored.groupBy(F.shiftright("__row", ROW_BITS).alias("p")).count().collect()}
    partitions = sorted(sizes)
    matrix = communication_matrix([sizes[p] for p in partitions], shards, seed)
    shared = spark.sparkContext.broadcast(dict(zip(partitions, matrix.tolist())))  # a row for each partition

    def labels(partition: int) -> np.ndarray:
        """Shard of each row of a partition."""
        random = np.random.default_rng([seed, partition])
        return random.permutation(np.repeat(np.arange(shards, dtype=np.int32), shared.value[partition]))

    @F.pandas_udf(IntegerType())
    def shard_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dealt, of_row = -1, np.zeros(0, dtype=np.int32)
        for ids in batches:
            partition, row = ids.to_numpy() >> ROW_BITS, ids.to_numpy() & ((1 << ROW_BITS) - 1)
            out = np.zeros(len(ids), dtype=np.int32)
            for p in np.unique(partition).tolist():  # a file holds the rows of one partition
                if p != dealt:
                    dealt, of_row = p, labels(p)
                out[partition == p] = of_row[row[partition == p]]
            yield pd.Series(out)

    ranges = max(0, math.ceil(math.log2(4 * int(spark.conf.get("spark.sql.shuffle.partitions")) / shards)))
    dealt = stored.withColumn("shard", shard_of("__row")) \
        .withColumn("__key", F.xxhash64(F.lit(seed), "__row")) \
        .withColumn("__range", F.shiftrightunsigned("__key", 63 - ranges) if ranges else F.lit(0).cast("bigint"))
    counted = sorted(tuple(r) for r in dealt.groupBy("shard", "__range").count().collect())  # a few for each task
    before, starts = dict.fromkeys(range(shards), 0), []
    for shard, key_range, n in counted:
        starts.append((shard, key_range, before[shard]))
        before[shard] += n
    offsets = spark.createDataFrame(starts, "shard int, __range bigint, __before bigint")
    order = Window.partitionBy("shard", "__range").orderBy("__key", "__row")
    return dealt.withColumn("__place", F.row_number().over(order) - 1) \
        .join(F.broadcast(offsets), ["shard", "__range"]) \
        .withColumn("slot", F.col("__before") + F.col("__place")) \
        .select(*[c for c in rows.columns if c not in made], *made)
