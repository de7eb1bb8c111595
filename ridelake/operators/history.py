"""Operators over change histories: de-duplication, current state and
type-2 versioning.

Every operator here is exact and built from DataFrame aggregates, windows and
joins. Sequential logic per key (previous change, next change) runs in
windows partitioned by ``(key, time bucket)``, so one key that holds a large
share of all rows is spread over many tasks; a small per-bucket summary
stitches neighbouring buckets together. Duplicate rows are removed by
aggregation, which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.columns import open_ended

# Width of the time buckets that split one key's history across tasks.
DEFAULT_BUCKET_MS = 3_600_000

_BUCKET = "__bucket"

# Keys are counted in so many groups; those of a group with more rows may be hot.
KEY_SLOTS = 4096
HOT_ROWS = 1 << 20


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def latest_per_key_time(
    df: DataFrame, keys: Sequence[str], ts: str, order: str = "msg_offset"
) -> DataFrame:
    """One row per ``(keys, ts)``: the row with the greatest ``order``.

    Rows that share ``order`` are copies, so any of them may win. This is an
    aggregation (``max`` of a struct led by ``order``), so copies collapse
    map-side before the shuffle.
    """
    group = [*keys, ts]
    rest = [c for c in df.columns if c not in group and c != order]
    packed = F.max(F.struct(F.col(order), *_cols(rest))).alias("__w")
    return df.groupBy(*group).agg(packed).select(
        *group, F.col(f"__w.{order}").alias(order), *[F.col(f"__w.{c}").alias(c) for c in rest]
    ).select(*df.columns)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Per key, the values of ``cols`` on the row with the greatest ``order``.

    ``max`` of a struct led by the ordering columns; combined map-side.
    """
    packed = F.max(F.struct(*_cols(order), *_cols(cols))).alias("__m")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"__m.{c}").alias(prefix + c) for c in [*order, *cols]]
    )


def with_bucket(df: DataFrame, ts: str, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    return df.withColumn(_BUCKET, F.floor(F.unix_millis(F.col(ts)) / F.lit(bucket_ms)))


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    prev: bool = True,
    nxt: bool = False,
    bucket: str = _BUCKET,
) -> DataFrame:
    """Adds ``prev_<c>`` and/or ``next_<c>`` for every column of ``order`` and
    ``cols``: the values on the previous / next row of the same key in
    ``order``, across the key's whole history.

    ``order`` must be unique within a key and ``bucket`` must be a
    non-decreasing function of it. Rows are windowed per ``(key, bucket)``;
    the first and last row of each bucket come from a per-bucket summary
    whose size is the number of non-empty buckets, not the number of rows.
    """
    names = [*order, *cols]
    wb = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    out = df.withColumn("__row", F.struct(*_cols(names)))
    if prev:
        out = out.withColumn("__prev_in", F.lag("__row").over(wb))
    if nxt:
        out = out.withColumn("__next_in", F.lead("__row").over(wb))

    summary = out.groupBy(*keys, bucket).agg(
        F.min("__row").alias("__first"), F.max("__row").alias("__last")
    )
    wk = Window.partitionBy(*keys).orderBy(bucket)
    edges = []
    if prev:
        edges.append(F.lag("__last").over(wk).alias("__prev_out"))
    if nxt:
        edges.append(F.lead("__first").over(wk).alias("__next_out"))
    summary = summary.select(*keys, bucket, *edges)

    out = out.join(summary, [*keys, bucket], "inner")
    extra = []
    if prev:
        p = F.coalesce(F.col("__prev_in"), F.col("__prev_out"))
        extra += [p.getField(c).alias(f"prev_{c}") for c in names]
    if nxt:
        n = F.coalesce(F.col("__next_in"), F.col("__next_out"))
        extra += [n.getField(c).alias(f"next_{c}") for c in names]
    return out.select(*df.columns, *extra)


def differs(cols: Sequence[str], left_prefix: str = "", right_prefix: str = "prev_") -> Column:
    """True when any column differs from its counterpart, NULL equal to NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(left_prefix + c).eqNullSafe(F.col(right_prefix + c))
    return cond


def change_points(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    attrs: Sequence[str],
    bucket_ms: int = DEFAULT_BUCKET_MS,
    with_valid_to: bool = True,
) -> DataFrame:
    """Rows that open a new state: a key's first row, and every row whose
    ``attrs`` differ (NULL-safe) from the previous row's.

    Input holds one row per ``(keys, ts)``. Dropped rows equal the state
    before them, so comparing with the previous row equals comparing with the
    previous kept row. With ``with_valid_to`` the output gets ``valid_to``:
    the time of the next kept row of the key, NULL for the last.

    One windowed pass per ``(key, bucket)`` decides every row but a bucket's
    first and finds the next kept row inside the bucket; a per-bucket summary
    (first row, last attributes, first kept time) decides the first rows and
    carries the next kept time across buckets.
    """
    base = df.columns
    b = with_bucket(df, ts, bucket_ms)
    sig = F.struct(*_cols(attrs))
    wb = Window.partitionBy(*keys, _BUCKET).orderBy(ts)
    rows = (
        b.withColumn("__sig", sig)
        .withColumn("__prev", F.lag("__sig").over(wb))
        .withColumn("__first", F.lag(ts).over(wb).isNull())
    )
    rows = rows.withColumn(
        "__intra", ~F.col("__first") & ~F.col("__sig").eqNullSafe(F.col("__prev"))
    )
    if with_valid_to:
        # Backwards in time the next kept row is a running minimum: one step a row.
        later = Window.partitionBy(*keys, _BUCKET).orderBy(F.col(ts).desc()).rowsBetween(
            Window.unboundedPreceding, -1)
        rows = rows.withColumn("__next_in", F.min(F.when(F.col("__intra"), F.col(ts))).over(later))

    summary = rows.groupBy(*keys, _BUCKET).agg(
        F.min(F.struct(F.col(ts), F.col("__sig"))).alias("__lo"),
        F.max(F.struct(F.col(ts), F.col("__sig"))).alias("__hi"),
        F.min(F.when(F.col("__intra"), F.col(ts))).alias("__first_intra"),
    )
    wk = Window.partitionBy(*keys).orderBy(_BUCKET)
    first_kept = F.lag("__hi").over(wk).isNull() | ~F.col("__lo.__sig").eqNullSafe(
        F.lag("__hi").over(wk).getField("__sig"))
    summary = summary.withColumn("__first_kept", first_kept)
    out_cols = [*keys, _BUCKET, "__first_kept"]
    if with_valid_to:
        opens = F.when(F.col("__first_kept"), F.col("__lo").getField(ts)).otherwise(
            F.col("__first_intra"))
        summary = summary.withColumn("__opens", opens).withColumn(
            "__next_out",
            F.min("__opens").over(Window.partitionBy(*keys).orderBy(F.col(_BUCKET).desc())
                                  .rowsBetween(Window.unboundedPreceding, -1)))
        out_cols.append("__next_out")
    joined = rows.join(summary.select(*out_cols), [*keys, _BUCKET], "inner")
    kept = joined.where(F.when(F.col("__first"), F.col("__first_kept")).otherwise(F.col("__intra")))
    if not with_valid_to:
        return kept.select(*base)
    return kept.select(*base, F.coalesce("__next_in", "__next_out").alias("valid_to"))


def scd2_versions(
    changes: DataFrame,
    keys: Sequence[str],
    ts: str,
    attrs: Sequence[str],
    deleted: str = "is_deleted",
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Type-2 versions from a change history with one row per ``(keys, ts)``.

    A change equal to its predecessor in ``attrs`` and the delete flag makes
    no version. Each remaining change opens a version valid from ``ts`` up to
    the next one; delete rows close the version before them and are removed.
    Output: the input columns without the flag, plus ``valid_from``,
    ``valid_to`` and ``is_current``.
    """
    v = change_points(changes, keys, ts, [*attrs, deleted], bucket_ms)
    return (
        v.where(~F.col(deleted))
        .withColumn("valid_from", F.col(ts))
        .withColumn("is_current", F.col("valid_to").isNull())
        .drop(deleted)
    )


def rows_by_slot(df: DataFrame, key: str) -> dict[int, int]:
    """Rows in each of ``KEY_SLOTS`` groups of keys. No key has more rows than its group."""
    counted = df.where(F.col(key).isNotNull()).groupBy(key_slot(key).alias("slot")).count()
    # At most KEY_SLOTS values.
    return {r["slot"]: r["count"] for r in counted.collect()}


def key_slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_SLOTS))


def marked_changes(df: DataFrame, key: str, ts: str, attrs: Sequence[str], others: dict[str, str], deleted: str = "is_deleted",
                   buckets: int | None = None) -> DataFrame:
    """One row per key and time, as ``latest_per_key_time`` takes it, with what a satellite
    and links need to know of its neighbours, for one shuffle of the rows.

    ``opens``: the row differs from the one before in ``attrs`` or the delete flag;
    ``valid_to`` is the time of the next such row. ``others`` are {flag: column}: the
    flag says that a live row differs in the column from the live row before. A key's rows
    come to one task, one of ``buckets`` if given; keys with very many rows are for ``change_points``.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    rows = rows.repartition(buckets, key) if buckets else rows.repartition(key)
    one = latest_per_key_time(rows, [key], ts)
    by_time = Window.partitionBy(key).orderBy(ts)
    state = F.struct(*_cols([*attrs, deleted]))
    marks = {"opens": ~state.eqNullSafe(F.lag(state).over(by_time))}
    for flag, column in others.items():
        live = F.when(~F.col(deleted), F.struct(column))
        before = F.last(live, ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
        marks[flag] = ~F.col(deleted) & ~live.eqNullSafe(before)
    # Backwards in time the next opening row is a running minimum: one step a row.
    later = Window.partitionBy(key).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return one.withColumns(marks).withColumn("valid_to", F.min(F.when(F.col("opens"), F.col(ts))).over(later))


def state_as_of(versions: DataFrame, at: Column) -> DataFrame:
    """Versions valid at one instant: ``valid_from <= at < valid_to``."""
    end = open_ended("valid_to")
    return versions.where((F.col("valid_from") <= at) & (end.isNull() | (at < end)))


def interval_join(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    version_key: str,
    at: str,
    select: Sequence[str],
) -> DataFrame:
    """Left join of facts to the version valid at ``facts[at]``.

    The equality on the key keeps this a hash or sort-merge join with a
    residual range condition (never a nested loop). Intervals include
    ``valid_from`` and exclude ``valid_to``; at most one version matches
    because a key's intervals do not overlap.
    """
    v = versions.select(
        F.col(version_key).alias("__vk"),
        F.col("valid_from").alias("__vf"),
        open_ended("valid_to").alias("__vt"),
        *[F.col(c).alias(f"__v_{c}") for c in select],
    )
    cond = (
        (F.col(fact_key) == F.col("__vk"))
        & (F.col("__vf") <= F.col(at))
        & (F.col("__vt").isNull() | (F.col(at) < F.col("__vt")))
    )
    joined = facts.join(v, cond, "left")
    return joined.select(
        *[F.col(c) for c in facts.columns],
        *[F.col(f"__v_{c}").alias(c) for c in select],
    )


def carry_forward_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    bucket: str = _BUCKET,
) -> DataFrame:
    """Adds ``out``: the greatest non-NULL ``value`` on this or any earlier
    row of the key (in ``order``), across the key's whole history.

    Windowed per ``(key, bucket)``; the carry from earlier buckets comes from
    a per-bucket summary, so a hot key is spread over many tasks.
    """
    wb = Window.partitionBy(*keys, bucket).orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = df.withColumn("__in", F.max(value).over(wb))
    summary = rows.groupBy(*keys, bucket).agg(F.max(value).alias("__bmax"))
    wk = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, bucket, F.max("__bmax").over(wk).alias("__before"))
    joined = rows.join(summary, [*keys, bucket], "inner")
    return joined.select(*df.columns, F.greatest("__in", "__before").alias(out))


def state_intervals(
    changes: DataFrame, keys: Sequence[str], ts: str, bucket_ms: int = DEFAULT_BUCKET_MS
) -> DataFrame:
    """Each change row (one per key and ``ts``) as a state valid from ``ts``
    to the next change of the key: adds ``valid_from`` and ``valid_to``."""
    b = with_bucket(changes, ts, bucket_ms)
    n = with_neighbours(b, keys, [ts], [], prev=False, nxt=True)
    return n.select(*changes.columns, F.col(ts).alias("valid_from"),
                    F.col(f"next_{ts}").alias("valid_to"))


def global_positions(df: DataFrame, order: str, n_buckets: int = 65536) -> DataFrame:
    """Adds ``position``: 1 + the number of rows whose ``order`` is smaller
    (the rank of the first of equal rows), exactly and without a single-task
    window over all rows.

    Rows are first counted per distinct value (combined map-side), values are
    grouped into at most ``n_buckets`` ranges, running counts are taken
    inside each range and across the (bounded) table of range totals.
    """
    counts = df.groupBy(order).agg(F.count(F.lit(1)).alias("__n"))
    bounds = counts.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df.withColumn("position", F.lit(None).cast("bigint"))
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, (hi - lo) // n_buckets + 1)
    counts = counts.withColumn("__r", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)))
    within = Window.partitionBy("__r").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("__in", F.coalesce(F.sum("__n").over(within), F.lit(0)))
    totals = counts.groupBy("__r").agg(F.sum("__n").alias("__t"))
    # At most n_buckets rows: a proven bound, so one ordered pass and a
    # broadcast are safe.
    across = Window.orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("__r", F.coalesce(F.sum("__t").over(across), F.lit(0)).alias("__before"))
    pos = counts.join(F.broadcast(totals), "__r").select(
        order, (F.col("__before") + F.col("__in") + F.lit(1)).cast("bigint").alias("position"))
    return df.join(pos, order, "inner")
