"""Marts that are given in configuration, and the whole way from the message log to served marts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.model import CDC_ENTITIES, HUB_KEYS, TOPIC_TABLE
from ridelake.plans import marts
from ridelake.plans.ingest import PARTITIONS, TopicLake, _run_ts, raw_positions, raw_rows, topic_of
from ridelake.plans.vault import VAULT_TABLES, VaultInputs, load_vault
from ridelake.session import apply_settings, ensure_utc, SESSION_SETTINGS
from ridelake.sources.store import Ledger, Warehouse
from ridelake.sources.tables import conform_changes, table_path
from ridelake.sources.topics import read_topics


@dataclass(frozen=True)
class ConfiguredMart:
    """A mart as Spark SQL over the vault tables, which go by their own names, and the table it is served as."""

    name: str
    sql: str
    target: str


VEHICLE_DAILY = ConfiguredMart("mart_vehicle_daily", Path(__file__).with_name("mart_vehicle_daily.sql").read_text(), "mart_vehicle_daily")


def tables_of(sql: str) -> list[str]:
    """The vault tables that a query names."""
    return [t for t in VAULT_TABLES if re.search(rf"\b{t}\b", sql, re.IGNORECASE)]


def serve_marts(spark: SparkSession, source_dir: str, configured: Sequence[ConfiguredMart]) -> dict[str, DataFrame]:
    """Loads the vault tables that the marts read, and replaces the target of each
    mart with its rows. Returns the targets by the name of their mart."""
    wh = Warehouse.for_source(spark, source_dir)
    vault = load_vault(spark, source_dir, sorted({t for m in configured for t in tables_of(m.sql)}), wh)
    # Names of temporary views in the user's session stay free.
    queries = spark.newSession()
    apply_settings(queries, SESSION_SETTINGS)
    for name in vault:
        wh.view(name, f"vault/{name}", queries)
    return {m.name: wh.replace(f"served/{m.target}", queries.sql(m.sql.strip().rstrip(";"))) for m in configured}


def mart_from_config(spark: SparkSession, source_dir: str, configured: Sequence[ConfiguredMart] = (VEHICLE_DAILY,)) -> DataFrame:
    """Serves the marts given in ``configured`` and returns the rows of the first."""
    ensure_utc(spark)
    return serve_marts(spark, source_dir, configured)[configured[0].name]


def landed_inputs(spark: SparkSession, lake: TopicLake) -> VaultInputs:
    """The rows of a topic lake as input of the vault. Changes without a time stay in the lake.
    Offsets of different partitions can be equal: the higher partition then counts as later."""
    order = F.col("msg_offset") * PARTITIONS + F.col("partition")
    landed = {e: lake.rows(e).withColumn("msg_offset", order) for e in HUB_KEYS}
    changes = {e: conform_changes(landed[e].where("__ts_ms IS NOT NULL"), spec).withColumn(
        "is_deleted", F.coalesce("is_deleted", F.lit(False))) for e, spec in CDC_ENTITIES.items()}
    return VaultInputs(spark, "", changes, landed["positions"])


def fill_raw_tables(lake: TopicLake, wh: Warehouse) -> None:
    """Adds the runs of the lake that the six raw tables don't hold yet."""
    ledger = Ledger(wh, "topic_raw")
    state, runs = ledger.state(), lake.runs()
    new = runs[state.get("run", 0):]
    if not new:
        return
    now, tables = _run_ts(None), {t: dict(p) for t, p in state["tables"].items()}
    for entity in HUB_KEYS:
        landed = lake.rows(entity, new)
        rows = raw_positions(landed, now) if entity == "positions" else raw_rows(landed, entity, now)
        for run, folder in ledger.write(entity, rows.withColumn("run", F.lit(int(new[-1]))), ["run"]).items():
            tables.setdefault(entity, {})[run] = [folder]
    ledger.commit({"tables": tables, "run": len(runs)})


def landed_quality(lake: TopicLake) -> DataFrame:
    """Rows of each landed table, and NULLs in each of its columns."""
    reports = []
    for entity in HUB_KEYS:
        rows = lake.rows(entity)
        counted = rows.agg(F.count(F.lit(1)).alias("rows"), F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("nulls")) for c in rows.columns]).alias("c"))
        reports.append(counted.select(F.lit(entity).alias("entity"), "rows", F.explode("c").alias("c")).select("entity", "rows", "c.*"))
    return reduce(DataFrame.unionByName, reports)


TOTALS = {"mart_route_hourly": "rides_cnt", "mart_route_speed_hourly": "events_cnt", "mart_city_kpi_hourly": "rides_cnt"}


def run_chain(spark: SparkSession, log: DataFrame, wh: Warehouse) -> DataFrame:
    """Lands what is new in a message log, fills the raw tables, loads the vault from all that has landed,
    replaces the served marts and stores a quality report. Returns each mart's rows and totals by hour."""
    ensure_utc(spark)
    lake = TopicLake(wh)
    lake.run(log)
    fill_raw_tables(lake, wh)
    wh.replace("quality/landed", landed_quality(lake))
    inputs = landed_inputs(spark, lake)
    vault = load_vault(spark, "", VAULT_TABLES, wh, inputs, "topic_vault")
    reports = []
    for name, total in TOTALS.items():
        served = wh.replace(f"topic_served/{name}", marts.compute_mart(name, vault, inputs.landed_positions))
        revenue = F.sum("revenue_sum") if "revenue_sum" in served.columns else F.lit(None)
        reports.append(served.groupBy("hour_ts").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(total).cast("bigint").alias("total"), revenue.cast("decimal(20,2)").alias("revenue_sum"),
        ).select(F.lit(name).alias("mart_name"), "hour_ts", "rows", "total", "revenue_sum"))
    return reduce(DataFrame.unionByName, reports)


def topic_to_marts(spark: SparkSession, source_dir: str, source: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The whole chain from the message log to the marts. ``source``: a stored log or, with ``fmt`` "kafka",
    the brokers; by default the log among the landed tables. A later run reads only new messages."""
    log = read_topics(spark, source or table_path(source_dir, TOPIC_TABLE), [topic_of(e) for e in HUB_KEYS], fmt)
    return run_chain(spark, log, Warehouse.for_source(spark, source or source_dir))
