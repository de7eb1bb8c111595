"""Exact continuous percentiles (linear interpolation) per group, without
holding a group's values in one task's memory.

Spark's ``percentile`` keeps a count per distinct value of a group in a hash
map; that is fine for values with few distinct levels (two-decimal speeds)
but not for fine-grained values in a very large group. Here distinct values
are counted with map-side combining, ranked inside value-range buckets of
their group (at most ``n_buckets`` per group) and stitched across buckets
with a per-group running total, so no step needs a whole group at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_GROUP = "__group"


def value_ranks(df: DataFrame, keys: Sequence[str], value: str,
                n_buckets: int = 1024) -> DataFrame:
    """One row per group and distinct non-NULL ``value``: ``__n`` copies,
    ``__first`` and ``__last`` their 0-based ranks in the group's order, and
    ``__count`` the group's number of values."""
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("__n"))
    stats = counts.groupBy(*keys).agg(
        F.min(value).alias("__lo"), F.max(value).alias("__hi"), F.sum("__n").alias("__count"))
    span = (F.col("__hi") - F.col("__lo")).cast("double")
    bucket = F.when(span > 0, F.least(
        F.floor((F.col(value) - F.col("__lo")).cast("double") / span * F.lit(n_buckets)),
        F.lit(n_buckets - 1))).otherwise(F.lit(0))
    ranked = counts.join(stats, keys, "inner").withColumn("__b", bucket)
    within = Window.partitionBy(*keys, "__b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = ranked.withColumn("__in", F.coalesce(F.sum("__n").over(within), F.lit(0)))
    totals = ranked.groupBy(*keys, "__b").agg(F.sum("__n").alias("__t"))
    across = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("__before", F.coalesce(F.sum("__t").over(across), F.lit(0)))
    ranked = ranked.join(totals.select(*keys, "__b", "__before"), [*keys, "__b"], "inner")
    first = F.col("__before") + F.col("__in")
    return ranked.select(*keys, value, "__n", "__count", first.alias("__first"),
                         (first + F.col("__n") - 1).alias("__last"))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      probs: dict[str, float], n_buckets: int = 1024) -> DataFrame:
    """Per group, the continuous percentile of ``value`` for each
    ``name: p`` in ``probs`` (as Spark's ``percentile``: rank h = (n-1)p,
    linear interpolation between the values at floor(h) and ceil(h)).
    Groups whose values are all NULL are absent."""
    keys = list(keys)
    if not keys:
        df = df.withColumn(_GROUP, F.lit(0))
        keys = [_GROUP]
    r = value_ranks(df, keys, value, n_buckets)

    def at(rank: F.Column) -> F.Column:
        return (F.col("__first") <= rank) & (rank <= F.col("__last"))

    aggs = []
    for name, p in probs.items():
        h = (F.col("__count") - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        aggs += [
            F.max(F.when(at(lo), F.col(value).cast("double"))).alias(f"__lo_{name}"),
            F.max(F.when(at(hi), F.col(value).cast("double"))).alias(f"__hi_{name}"),
            F.max(h - lo).alias(f"__f_{name}"),
        ]
    out = r.groupBy(*keys).agg(*aggs)
    cols = [
        (F.col(f"__lo_{n}") + F.col(f"__f_{n}") * (F.col(f"__hi_{n}") - F.col(f"__lo_{n}")))
        .alias(n) for n in probs
    ]
    out = out.select(*keys, *cols)
    return out.drop(_GROUP) if keys == [_GROUP] else out
