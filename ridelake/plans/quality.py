"""Data-quality checks across the landed layer: row counts per load stage,
NULL counts, uniqueness, conflicting and out-of-order changes, orphaned
foreign keys and out-of-range times.

Reports that are kept are written to the warehouse with the run time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.columns import in_vault_range, micros_to_ts, millis_to_ts, parse_rfc3339
from ridelake.model import CDC_ENTITIES, POSITIONS_TABLE
from ridelake.operators.history import HOT_ROWS, latest_per_key_time, rows_by_slot, with_bucket, with_neighbours
from ridelake.session import ensure_utc
from ridelake.sources.store import Warehouse
from ridelake.sources.tables import changes, read_table


def _keep_report(spark: SparkSession, source_dir: str, name: str, report: DataFrame) -> DataFrame:
    run = dt.datetime.now(dt.timezone.utc)
    wh = Warehouse.for_source(spark, source_dir)
    stored = wh.replace(f"quality/{name}", report.withColumn(
        "run_time", F.lit(run).cast("timestamp")))
    return stored.drop("run_time")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def dq_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per entity at each load stage: landed, distinct changes, keys and
    current keys."""
    ensure_utc(spark)
    parts = []
    for entity, e in CDC_ENTITIES.items():
        ch = changes(spark, source_dir, entity)
        # The last change of a key is its greatest (change time, offset): the
        # winner of the key's latest change time.
        per_key = ch.groupBy(e.key).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("change_time").alias("times"),
            F.max(F.struct("change_time", "msg_offset", "is_deleted")).alias("__l"))
        parts.append(per_key.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("landed_rows"),
            F.coalesce(F.sum("times"), F.lit(0)).cast("bigint").alias("distinct_changes"),
            F.count(F.lit(1)).alias("keys"),
            F.count_if(~F.col("__l.is_deleted")).alias("current_keys"),
        ).select(F.lit(entity).alias("entity"), "landed_rows", "distinct_changes", "keys",
                 "current_keys"))
    return _keep_report(spark, source_dir, "dq_row_counts", _union(parts))


LANDED_TABLES = ("route_changes", "vehicle_changes", "user_changes", "ride_changes",
                 "payment_changes", POSITIONS_TABLE)


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """NULL count of every top-level column in one pass, unpivoted."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    long = wide.unpivot("__total", df.columns, "column_name", "null_rows")
    return long.select(
        F.lit(table).alias("table_name"), "column_name", "null_rows",
        F.col("__total").alias("total_rows"),
        F.try_divide("null_rows", "__total").alias("null_share"))


def dq_null_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs per column of every landed table."""
    parts = [null_counts(read_table(spark, source_dir, t), t) for t in LANDED_TABLES]
    return _keep_report(spark, source_dir, "dq_null_checks", _union(parts))


def dq_duplicate_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails held by more than one current user."""
    ensure_utc(spark)
    ch = changes(spark, source_dir, "users")
    d = latest_per_key_time(ch, ["user_id"], "change_time")
    last = d.groupBy("user_id").agg(F.max(F.struct("change_time", "is_deleted", "email"))
                                    .alias("__l"))
    cur = last.where(~F.col("__l.is_deleted")).select("user_id", F.col("__l.email").alias("email"))
    g = cur.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("users"), F.min("user_id").alias("first_user_id"),
        F.max("user_id").alias("last_user_id"))
    return g.where(F.col("users") >= 2)


def dq_conflicting_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes with the same key and time but different content."""
    ensure_utc(spark)
    parts = []
    for entity, e in CDC_ENTITIES.items():
        df = read_table(spark, source_dir, e.table)
        content = F.struct(*[F.col(c) for c in df.columns if c != "msg_offset"])
        g = df.groupBy(e.key, "__ts_ms").agg(F.count_distinct(content).alias("versions"))
        parts.append(g.where(F.col("versions") > 1).select(
            F.lit(entity).alias("entity"), F.col(e.key).cast("string").alias("key_value"),
            millis_to_ts("__ts_ms").alias("change_time"), "versions"))
    return _union(parts)


# Foreign keys drawn between the source tables: (child, column, parent, key).
RELATIONS = (
    ("ride_changes", "user_id", "user_changes", "user_id"),
    ("ride_changes", "route_id", "route_changes", "route_id"),
    ("ride_changes", "vehicle_id", "vehicle_changes", "vehicle_id"),
    ("payment_changes", "ride_id", "ride_changes", "ride_id"),
    ("payment_changes", "user_id", "user_changes", "user_id"),
    ("vehicle_changes", "route_id", "route_changes", "route_id"),
    (POSITIONS_TABLE, "vehicle_id", "vehicle_changes", "vehicle_id"),
)


def dq_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key values that match no row of the referenced table."""
    parts = []
    for child, col, parent, key in RELATIONS:
        c = read_table(spark, source_dir, child).where(F.col(col).isNotNull())
        counts = c.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        keys = read_table(spark, source_dir, parent).select(F.col(key).alias(col)).distinct()
        orphans = counts.join(keys, col, "left_anti")
        parts.append(orphans.select(F.lit(f"{child}.{col}").alias("relation"),
                                    F.col(col).cast("string").alias("fk_value"), "rows"))
    return _union(parts)


def _range_check(df: DataFrame, table: str, column: str, ts: F.Column,
                 missing: F.Column) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(missing).alias("missing"),
        F.count_if(~missing & ~in_vault_range(ts)).alias("out_of_range"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
             "checked", "missing", "out_of_range")


def dq_time_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and out-of-range times per table and column."""
    ensure_utc(spark)
    micros = {"user_changes": ["created_at"], "ride_changes": ["start_time", "end_time"],
              "payment_changes": ["created_at"]}
    parts = []
    for table, cols in micros.items():
        df = read_table(spark, source_dir, table)
        for c in cols:
            parts.append(_range_check(df, table, c, micros_to_ts(c), F.col(c).isNull()))
        parts.append(_range_check(df, table, "__ts_ms", millis_to_ts("__ts_ms"),
                                  F.col("__ts_ms").isNull()))
    pos = read_table(spark, source_dir, POSITIONS_TABLE)
    t = parse_rfc3339("event_type")
    parts.append(_range_check(pos, POSITIONS_TABLE, "event_type", t, t.isNull()))
    return _union(parts)


def dq_change_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Updates or deletes with no live row before them, and creates of keys
    that are already live."""
    ensure_utc(spark)
    parts = []
    for entity in ("users", "rides", "payments"):
        key = CDC_ENTITIES[entity].key
        ch = changes(spark, source_dir, entity).select(key, "op", "change_time", "msg_offset")
        d = latest_per_key_time(ch, [key], "change_time").drop("msg_offset")
        n = with_neighbours(with_bucket(d, "change_time"), [key], ["change_time"], ["op"])
        prev_live = F.col("prev_change_time").isNotNull() & (F.col("prev_op") != F.lit("d"))
        issue = (
            F.when(F.col("op").isin("u", "d") & ~prev_live, F.lit("orphan_update"))
            .when(F.col("op").isin("c", "r") & prev_live, F.lit("repeat_create"))
        )
        parts.append(n.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
            F.lit(entity).alias("entity"), F.col(key).cast("string").alias("key_value"),
            "change_time", "op", "issue"))
    return _union(parts)


def vault_violations(tables: dict[str, DataFrame], hot_rows: int = HOT_ROWS) -> DataFrame:
    """Rule violations of vault tables, which Parquet cannot enforce: one row
    per table and rule with the number of offending rows (0 when it holds).

    Hubs: one row per key. Links: one row per driving key and load date; every
    non-NULL end has a hub row. Satellites: one row per key and valid_from, at
    most one current row per key, non-empty intervals, no overlap with the
    next version, and ids present in the hub. Versions of keys that may have
    more than ``hot_rows`` are spread over tasks by time.
    """
    from ridelake.model import HUB_KEYS, LINKS, SATELLITES

    parts = []

    def report(table: str, rule: str, offending: DataFrame) -> None:
        parts.append(offending.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"))

    def dupes(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)

    for entity, key in HUB_KEYS.items():
        name = f"h_{entity}"
        if name in tables:
            report(name, "duplicate_key", dupes(tables[name], [key]))
    for name, spec in LINKS.items():
        if name not in tables:
            continue
        link = tables[name]
        report(name, "duplicate_key", dupes(link, [spec.driving_key, "load_date"]))
        for end, hub in ((spec.driving_key, spec.driving_hub), (spec.other_key, spec.other_hub)):
            if f"h_{hub}" in tables:
                keys = tables[f"h_{hub}"].select(F.col(HUB_KEYS[hub]).alias(end))
                report(name, f"{end}_without_hub",
                       link.where(F.col(end).isNotNull()).join(keys, end, "left_anti"))
    for name, spec in SATELLITES.items():
        if name not in tables:
            continue
        sat, key = tables[name], spec.key
        report(name, "duplicate_key", dupes(sat, [key, "valid_from"]))
        report(name, "several_current", dupes(sat.where("is_current"), [key]))
        report(name, "empty_interval", sat.where(F.col("valid_to") <= F.col("valid_from")))
        n = sat.select(key, "valid_from", "valid_to")
        if max(rows_by_slot(sat, key).values(), default=0) > hot_rows:
            n = with_neighbours(with_bucket(n, "valid_from"), [key], ["valid_from"], [], prev=False, nxt=True)
        else:
            n = n.withColumn("next_valid_from", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")))
        report(name, "overlap", n.where(
            F.col("next_valid_from").isNotNull()
            & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("next_valid_from")))))
        hub = f"h_{spec.entity}"
        if hub in tables:
            # Ids that the hub doesn't hold for the row's key, found where the keys are stored.
            # Only if there are any, they are looked for under all other keys.
            held = tables[hub].select(key, F.col("id").alias("__held"))
            amiss = sat.select(key, "id").join(held, key, "left").where(
                F.coalesce(F.col("id") != F.col("__held"), F.lit(True))).select("id").distinct()
            report(name, "id_without_hub", amiss.limit(0) if amiss.isEmpty() else amiss.join(
                tables[hub].select("id"), "id", "left_anti"))
    return _union(parts)


def dq_vault_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the vault and checks its keys, intervals and hub references."""
    from ridelake.plans.vault import load_vault

    report = vault_violations(load_vault(spark, source_dir))
    return _keep_report(spark, source_dir, "dq_vault_integrity", report)
