"""Inputs that once lost rows, failed or shifted times; rows are made up here."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from ridelake.functions.columns import utc_instant
from ridelake.operators.history import change_points
from ridelake.operators.vault import merge_hub
from ridelake.plans import incremental, ingest, marts, quality, rides, vault
from ridelake.sources import messages


@pytest.fixture
def far_zone():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_times_do_not_depend_on_the_machines_zone(spark, data_dir, far_zone):
    folder = f"{data_dir}/sf0.001"
    loaded = ingest.raw_load_routes(spark, folder, "2025-03-06T12:00:00")
    assert {r.s for r in loaded.select(F.col("upload_timestamp").cast("string").alias("s")).collect()} == {"2025-03-06 12:00:00"}
    at_noon = rides.users_as_of(spark, folder).collect()
    assert sorted(map(str, at_noon)) == sorted(map(str, rides.users_as_of(spark, folder, "2025-03-06T12:00:00+00:00").collect()))
    assert utc_instant("2025-03-06T12:00:00").utcoffset() == dt.timedelta(0)


@pytest.mark.parametrize("entity", ["users", "routes", "vehicles", "rides", "payments"])
def test_raw_loads_hold_every_landed_row(spark, data_dir, entity):
    folder = f"{data_dir}/sf0.001"
    landed = spark.read.parquet(f"{folder}/{entity[:-1]}_changes.parquet")
    raw = getattr(ingest, f"raw_load_{entity}")(spark, folder)
    key = f"{entity[:-1]}_id"
    want = landed.select(key, "__op", F.timestamp_millis("__ts_ms"), "msg_offset").collect()
    got = raw.select(key, "op", "change_time", "msg_offset").collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_refreshed_mart_keeps_rides_without_a_start(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    for table in ("route", "vehicle", "user", "payment"):
        spark.read.parquet(f"{folder}/{table}_changes.parquet").write.parquet(f"{tmp_path}/{table}_changes.parquet")
    changes = spark.read.parquet(f"{folder}/ride_changes.parquet")
    some = F.abs(F.xxhash64("ride_id")) % 9 == 0
    changes.withColumn("start_time", F.when(~some, F.col("start_time"))).write.parquet(f"{tmp_path}/ride_changes.parquet")
    whole = marts.mart_route_hourly(spark, str(tmp_path)).collect()
    assert any(r.hour_ts is None for r in whole)
    assert sorted(map(str, incremental.mart_incremental_refresh(spark, str(tmp_path)).collect())) == sorted(map(str, whole))


def test_an_empty_first_batch_changes_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    whole = incremental.vault_incremental_load(spark, folder).collect()
    assert sorted(map(str, incremental.vault_incremental_load(spark, folder, -1).collect())) == sorted(map(str, whole))


def test_null_shares_of_an_empty_table(spark):
    rows = quality.null_counts(spark.createDataFrame([], "a int"), "t").collect()
    assert [(r.total_rows, r.null_share) for r in rows] == [(0, None)]


def test_a_hub_takes_the_earliest_load_date(spark):
    hub = spark.createDataFrame([(1, "id", dt.datetime(2025, 3, 5))], "k int, id string, load_date timestamp")
    late = spark.createDataFrame([(1, "other", dt.datetime(2025, 3, 4)), (2, "new", dt.datetime(2025, 3, 6))], hub.schema)
    assert sorted((r.k, r.id, r.load_date.day) for r in merge_hub(hub, late, "k").collect()) == [(1, "id", 4), (2, "new", 6)]


def test_vehicles_known_only_from_rows_without_event_id(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    for table in ("vehicle", "ride"):
        spark.read.parquet(f"{folder}/{table}_changes.parquet").write.parquet(f"{tmp_path}/{table}_changes.parquet")
    one = spark.read.parquet(f"{folder}/vehicle_positions.parquet").limit(1)
    one.withColumns({"event_id": F.lit(None).cast("string"), "vehicle_id": F.lit(987654).cast("bigint"),
                     "event_type": F.lit("2025-03-05T10:00:00Z")}).write.parquet(f"{tmp_path}/vehicle_positions.parquet")
    assert vault.hub_vehicles(spark, str(tmp_path)).filter("vehicle_id = 987654").count() == 1


def test_a_message_with_a_null_payload_lacks_its_key(spark):
    value = spark.createDataFrame([('{"payload": null}',), ("[1]",), ('{"payload": 3}',)], "value string")
    reasons = messages.parsed(value).select(messages.change_reason("rides").alias("r")).collect()
    assert [r.r for r in reasons] == ["missing_key", "invalid_json", "invalid_json"]


def test_a_mart_can_be_added_by_configuration(spark, data_dir):
    own = incremental.PublishedMart("n", "SELECT vehicle_type, count(*) AS n FROM {s_routes} GROUP BY ALL", ("s_routes",))
    report = incremental.mart_publish(spark, f"{data_dir}/sf0.001", {"routes_by_type": own}).collect()
    assert report[0].mart_name == "routes_by_type" and report[0].total > 0


def test_versions_take_time_in_proportion_to_changes(spark):
    def seconds(n):
        rows = spark.range(n).select(F.lit(1).alias("k"), F.timestamp_millis(F.col("id")).alias("t"), (F.col("id") % 7).alias("a"))
        start = time.monotonic()
        change_points(rows, ["k"], "t", ["a"]).write.format("noop").mode("overwrite").save()
        return time.monotonic() - start

    seconds(1000)
    assert seconds(200_000) < 60
