"""Jobs without reference SQL, checked by round trips, brute force and
idempotent reruns."""

import json

from pyspark.sql import functions as F

from ridelake.model import SATELLITES
from ridelake.operators.vault import satellite_rows
from ridelake.plans import gps, incremental, ingest, rides, vault
from ridelake.sources.tables import changes, read_table


def test_event_messages_parse_back_to_their_rows(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    msgs = {r.msg_offset: r for r in ingest.event_publish(spark, src).collect()}
    rows = read_table(spark, src, "vehicle_positions").where("event_id IS NOT NULL").collect()
    assert len(msgs) == len({r.msg_offset for r in rows})
    for r in rows:
        m = msgs[r.msg_offset]
        assert m.message_key is None
        v = json.loads(m.value)
        coords = None if r.coordinates is None else {
            "latitude": r.coordinates.latitude, "longitude": r.coordinates.longitude}
        assert v == {"event_id": r.event_id, "vehicle_id": r.vehicle_id,
                     "route_number": r.route_number, "event_type": r.event_type,
                     "coordinates": coords, "speed_kmh": r.speed_kmh,
                     "passengers_estimated": r.passengers_estimated}


def test_route_snapshot_round_trip(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    current = {r.route_id: r for r in rides.current_routes(spark, src).collect()}
    snap = ingest.cdc_snapshot(spark, src).collect()
    assert {r.route_id for r in snap} == set(current)
    for r in snap:
        v = json.loads(r.value)
        assert json.loads(r.key) == {"route_id": r.route_id}
        assert (v["__op"], v["__table"], v["__ts_ms"]) == ("r", "routes", 1741564800000)
        c = current[r.route_id]
        assert v["route_number"] == c.route_number and v["vehicle_type"] == c.vehicle_type
        assert v["base_fare"] == (None if c.base_fare is None else f"{c.base_fare:.2f}")


def test_unwrapped_images_equal_the_envelopes(spark, data_dir):
    src = f"{data_dir}/odd"
    log = {(r.topic, r.partition, r.offset): r.value for r in
           read_table(spark, src, "topic_messages").where("topic LIKE 'cdc.raw.%'").collect()}
    out = ingest.cdc_unwrap(spark, src).collect()
    assert out
    for r in out:
        env = json.loads(bytes(log[(r.topic, r.partition, r.offset)]).decode())
        image = env["before"] if env["op"] == "d" else env["after"]
        assert (r.op, r.source_table) == (env["op"], env["source"]["table"])
        if image is None:
            assert r.row_json is None and r.row_key is None
        else:
            assert json.loads(r.row_json) == image
            key = "ride_id" if r.topic == "cdc.raw.rides" else "user_id"
            assert r.row_key == str(image[key])


def test_raw_load_rerun_replaces_its_run(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    n = read_table(spark, src, "user_changes").count()
    run = "2025-03-10T01:02:03"
    first = ingest.raw_load_users(spark, src, run_ts=run)
    assert first.count() == n
    again = ingest.raw_load_users(spark, src, run_ts=run)
    assert again.count() == n
    assert again.select("load_source").distinct().count() == 1


def test_topic_ingest_rerun_adds_nothing(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    a = {(r.entity, r.day): r.rows for r in ingest.topic_ingest(spark, src).collect()}
    b = {(r.entity, r.day): r.rows for r in ingest.topic_ingest(spark, src).collect()}
    assert a == b


def test_vault_ids_agree_and_rerun_is_stable(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    first = {r.table_name: r.rows for r in vault.vault_load(spark, src).collect()}
    second = {r.table_name: r.rows for r in vault.vault_load(spark, src).collect()}
    assert first == second
    hub = vault.hub_users(spark, src)
    sat = vault.sat_users(spark, src)
    assert sat.join(hub, ["id", "user_id"], "left_anti").count() == 0
    link = vault.link_ride_user(spark, src).where("user_id IS NOT NULL")
    assert link.join(hub, "user_id", "left_anti").count() == 0


def test_batch_replay_matches_loads_of_each_prefix(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    report = {r.batch: r for r in incremental.vault_batch_replay(spark, src).collect()}
    ch = incremental.arrival_batches(changes(spark, src, "payments"), 7)
    for b in range(1, 8):
        sat = satellite_rows(SATELLITES["s_payments"], ch.where(F.col("batch") <= b))
        assert report[b].versions == sat.count()
        assert report[b].current == sat.where("is_current").count()
        assert report[b].pending_current == sat.where("is_current AND status = 'pending'").count()


def test_publish_rerun_writes_the_same(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    a = sorted(tuple(r) for r in incremental.mart_publish(spark, src).collect())
    b = sorted(tuple(r) for r in incremental.mart_publish(spark, src).collect())
    assert a == b and len(a) == 3


def test_approximate_distinct_riders_within_bound(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    live = rides.live_rides(spark, src).where("route_id IS NOT NULL")
    exact = {(r.hour_ts, r.route_id): r.n for r in live.groupBy(
        F.date_trunc("hour", "start_time").alias("hour_ts"), "route_id").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    approx = {(r.hour_ts, r.route_id): r.approx_riders
              for r in rides.approx_uniq_riders_hourly(spark, src).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert (approx[k] == 0) if n == 0 else abs(approx[k] - n) <= 0.05 * n


def test_approximate_speed_quantiles_rank_bound(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    approx = {(r.hour_ts, r.route_number): r for r in
              gps.approx_speed_quantiles_hourly(spark, src).collect()}
    p = read_table(spark, src, "vehicle_positions")
    from ridelake.functions.columns import parse_rfc3339
    p = p.withColumn("t", parse_rfc3339("event_type")).where(
        "route_number IS NOT NULL AND speed_kmh IS NOT NULL AND t IS NOT NULL")
    groups = p.groupBy(F.date_trunc("hour", "t").alias("h"), "route_number").agg(
        F.sort_array(F.collect_list("speed_kmh")).alias("v")).collect()
    assert len(groups) == len(approx)
    for g in groups:
        a, n = approx[(g.h, g.route_number)], len(g.v)
        assert a.n == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, a.p50), (0.95, a.p95)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(g.v) if x == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_vault_integrity_holds_and_finds_planted_faults(spark, data_dir):
    import datetime as dt

    from ridelake.plans import quality

    src = f"{data_dir}/sf0.001"
    clean = quality.dq_vault_integrity(spark, src).collect()
    assert clean and all(r.violations == 0 for r in clean)

    # Made-up vault rows with one fault of each kind.
    t = [dt.datetime(2025, 3, 3, h) for h in range(5)]
    hub = spark.createDataFrame([("a", 1, t[0], "s"), ("a2", 1, t[0], "s"), ("b", 2, t[0], "s")],
                                "id string, route_id long, load_date timestamp, load_source string")
    sat = spark.createDataFrame([
        ("a", 1, "n", "bus", None, t[0], t[2], False),
        ("a", 1, "n", "bus", None, t[1], None, True),     # overlaps the version before
        ("b", 2, "n", "bus", None, t[3], t[3], True),     # empty interval
        ("b", 2, "n", "bus", None, t[4], None, True),     # second current row
        ("x", 9, "n", "bus", None, t[0], None, True),     # id missing from the hub
    ], "id string, route_id long, route_number string, vehicle_type string, "
       "base_fare decimal(10,2), valid_from timestamp, valid_to timestamp, is_current boolean")
    got = {(r.table_name, r.rule): r.violations
           for r in quality.vault_violations({"h_routes": hub, "s_routes": sat}).collect()}
    assert got[("h_routes", "duplicate_key")] == 1
    assert got[("s_routes", "overlap")] == 1
    assert got[("s_routes", "empty_interval")] == 1
    assert got[("s_routes", "several_current")] == 1
    assert got[("s_routes", "id_without_hub")] == 1
    assert got[("s_routes", "duplicate_key")] == 0
