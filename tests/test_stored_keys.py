"""Vault tables of events are stored by their keys, so that these meet without a shuffle."""

import pytest
from pyspark.sql import functions as F

from ridelake.functions.columns import surrogate_id
from ridelake.plans.quality import vault_violations
from ridelake.plans.vault import VaultInputs, load_vault
from ridelake.sources.store import Warehouse

TABLES = ("h_vehicles", "h_positions", "l_position_vehicle", "s_positions")


@pytest.fixture
def inputs(spark):
    # Made-up GPS rows: 40 events of 5 vehicles, each sent twice, the second time with another speed.
    rows = spark.range(80).select(
        F.format_string("event-%02d", F.col("id") % 40).alias("event_id"), (F.col("id") % 5).alias("vehicle_id"),
        F.lit("7").alias("route_number"), F.format_string("2025-03-03T%02d:00:00Z", F.floor(F.col("id") / 4)).alias("event_type"),
        F.struct(F.lit(50.0).alias("latitude"), F.lit(30.0).alias("longitude")).alias("coordinates"),
        F.col("id").cast("double").alias("speed_kmh"), F.lit(3).alias("passengers_estimated"), F.col("id").alias("msg_offset"))
    none = spark.createDataFrame([], "vehicle_id long, change_time timestamp")
    return VaultInputs(spark, "", {"vehicles": none, "rides": none}, rows)


@pytest.fixture
def no_broadcast(spark):
    """Plans as for large tables."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def shuffles(df, column):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and column in line]


def test_checks_do_not_shuffle_events(spark, inputs, tmp_path, no_broadcast):
    wh = Warehouse(spark, "checks", str(tmp_path))
    vault = load_vault(spark, "", TABLES, wh, inputs)
    report = vault_violations(vault)
    assert not shuffles(report, "position_event_id")
    assert all(r.violations == 0 for r in report.collect())
    # Tables read by their paths lack the buckets; results are the same.
    plain = {n: spark.read.parquet(*vault[n].inputFiles()) for n in TABLES}
    assert shuffles(vault_violations(plain), "position_event_id")
    assert vault_violations(plain, hot_rows=0).collect() == report.collect()


def test_earlier_ids_are_found_without_a_shuffle(spark, inputs, tmp_path, no_broadcast):
    wh = Warehouse(spark, "earlier", str(tmp_path))
    held = spark.createDataFrame([("event-01", "old-1"), ("event-99", "old-99")], "position_event_id string, id string").select(
        "id", "position_event_id", F.lit("2025-03-09 00:00:00").cast("timestamp").alias("load_date"), F.lit("old").alias("load_source"))
    wh.replace("v/h_positions", held)
    vault = load_vault(spark, "", TABLES, wh, inputs, "v", stored_ids=True)
    hub = {r.position_event_id: r for r in vault["h_positions"].collect()}
    assert len(hub) == vault["h_positions"].count() == 41
    assert (hub["event-01"].id, hub["event-01"].load_source, hub["event-01"].load_date.day) == ("old-1", "old", 3)
    assert (hub["event-99"].id, hub["event-99"].load_date.day) == ("old-99", 9)
    assert hub["event-02"].id == spark.range(1).select(surrogate_id("positions", F.lit("event-02"))).first()[0]
    for table, column in (("s_positions", "id"), ("l_position_vehicle", "hub_positions_id")):
        got = vault[table].collect()
        assert got and all(r[column] == hub[r.position_event_id].id for r in got)
        assert not shuffles(vault[table].join(vault["h_positions"], "position_event_id"), "position_event_id")
    again = load_vault(spark, "", TABLES, wh, inputs, "v", stored_ids=True)
    assert all(sorted(map(repr, again[n].collect())) == sorted(map(repr, vault[n].collect())) for n in TABLES)


def test_an_id_of_another_key_is_in_the_hub(spark):
    hub = spark.createDataFrame([("a", 1), ("b", 2)], "id string, route_id long")
    # Made-up versions: one has the id of another key, one an id that no key has.
    versions = spark.createDataFrame([("a", 1), ("a", 2), ("x", 2)], "id string, route_id long").select(
        "id", "route_id", F.lit("2025-03-03").cast("timestamp").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"))
    got = {r.rule: r.violations for r in vault_violations({"h_routes": hub, "s_routes": versions}).collect() if r.table_name == "s_routes"}
    assert got["id_without_hub"] == 1
