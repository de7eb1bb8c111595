"""Incremental and streaming paths end equal to the batch jobs."""

import compare
from pyspark.sql import functions as F

from ridelake.plans import incremental, ingest, marts, rides, vault
from ridelake.sources.store import Warehouse
from ridelake.sources.tables import changes
from ridelake.streaming import jobs as streaming


def same(a, b, keys):
    cols = a.columns
    problems = compare.keyed_diff(compare.exact_rows_spark(a, cols),
                                  compare.exact_rows_spark(b.select(*cols), cols),
                                  [cols.index(k) for k in keys])
    assert not problems, problems


def test_incremental_user_load_equals_full_load(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    same(incremental.vault_incremental_load(spark, src), vault.sat_users(spark, src),
         ["user_id", "valid_from"])


def test_hourly_refresh_equals_full_mart(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    same(incremental.mart_incremental_refresh(spark, src), marts.mart_route_hourly(spark, src),
         ["hour_ts", "route_id"])


def test_a_refresh_leaves_other_hours_alone(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    ride_changes, payments = changes(spark, src, "rides"), changes(spark, src, "payments")
    mart = incremental.RouteMart(spark, src, Warehouse(spark, "test", str(tmp_path)), "mart")
    first = ride_changes.where("start_time is not null").agg(F.min("ride_id")).first()[0]
    late = F.col("ride_id").eqNullSafe(F.lit(first))
    mart.refresh(ride_changes.where(~late), payments, F.lit(True))
    before = mart.ledger.state()["tables"]["mart"]
    whole = mart.refresh(ride_changes, payments, late)
    after = mart.ledger.state()["tables"]["mart"]
    assert 0 < len([h for h in after if before.get(h) != after[h]]) < len(after) / 2
    same(whole, marts.mart_route_hourly(spark, src), ["hour_ts", "route_id"])


def test_streamed_satellite_equals_batch(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    same(streaming.stream_vault_load(spark, src), vault.sat_rides(spark, src),
         ["ride_id", "valid_from"])


def test_streams_land_what_batch_decodes(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    same(streaming.stream_ingest(spark, src), ingest.gps_decode(spark, src),
         ["partition", "offset"])
    restart = streaming.stream_ingest_restart(spark, src)
    same(restart, ingest.cdc_decode_payments(spark, src), ["partition", "offset"])


def test_batch_replay_ends_at_full_satellite(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    last = incremental.vault_batch_replay(spark, src).orderBy("batch").collect()[-1]
    sat = vault.sat_payments(spark, src)
    assert last.versions == sat.count()
    assert last.current == sat.where("is_current").count()


def test_reconciliation_matches(spark, data_dir):
    row = incremental.revenue_reconciliation(spark, f"{data_dir}/sf0.01").first()
    assert row.matches


def test_current_routes_are_current_satellite_rows(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    cur = rides.current_routes(spark, src)
    assert cur.count() == vault.sat_routes(spark, src).where("is_current").count()
