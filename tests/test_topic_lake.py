"""Landing topics run by run, and the marts made from what has landed."""

import pytest
from pyspark.sql import functions as F

from ridelake.plans import ingest, serving, vault
from ridelake.sources.store import Ledger, Warehouse


def contents(lake):
    rows = {e: sorted(map(str, lake.rows(e).collect())) for e in ingest.ENTITIES}
    return rows, sorted(map(str, lake.rejects().collect()))


def test_runs_add_up_to_one(spark, data_dir, tmp_path):
    log = spark.read.parquet(f"{data_dir}/sf0.001/topic_messages.parquet")
    wh = Warehouse(spark, "city", str(tmp_path))
    whole, parts = ingest.TopicLake(wh, "whole"), ingest.TopicLake(wh, "parts")
    read = whole.run(log)
    early = log.where(F.col("offset") < 40)
    first = parts.run(early)
    second = parts.run(log.where(F.col("offset") >= 20))  # the broker has forgotten some, and holds some that were read
    assert {e: first[e] + second[e] for e in read} == read
    assert parts.run(log) == dict.fromkeys(ingest.ENTITIES, 0)
    assert contents(parts) == contents(whole)
    assert contents(whole)[1] == sorted(map(str, ingest.msg.rejects(log).collect()))


def test_a_run_that_stops_is_repeated_whole(spark, data_dir, tmp_path, monkeypatch):
    log = spark.read.parquet(f"{data_dir}/sf0.001/topic_messages.parquet")
    lake = ingest.TopicLake(Warehouse(spark, "city", str(tmp_path)))

    def stop(self, state):
        raise OSError("made-up failure")

    with monkeypatch.context() as patched:
        patched.setattr(Ledger, "commit", stop)
        with pytest.raises(OSError):
            lake.run(log)
    assert lake.rows("rides").count() == 0
    lake.run(log)
    assert lake.rows("rides").count() == ingest.msg.decode_changes(log, "rides").count()


def test_chain_equals_marts_over_landed_tables(spark, data_dir, tmp_path):
    log = spark.read.parquet(f"{data_dir}/sf0.001/topic_messages.parquet")
    wh = Warehouse(spark, "city", str(tmp_path / "warehouse"))
    serving.run_chain(spark, log.where(F.col("offset") % 3 == 0).where(F.col("offset") < 30), wh)
    rest = log.where(F.col("offset") >= 30).unionByName(log.where(F.col("offset") < 30))
    got = serving.run_chain(spark, rest, Warehouse(spark, "town", str(tmp_path / "warehouse"))).collect()
    landed = ingest.TopicLake(Warehouse(spark, "town", str(tmp_path / "warehouse")))
    tables = {"positions": "vehicle_positions"} | {e: c.table for e, c in ingest.CDC_ENTITIES.items()}
    for entity, table in tables.items():
        rows = landed.rows(entity).withColumn("msg_offset", F.col("msg_offset") * 1000 + F.col("partition"))
        rows = rows if entity == "positions" else rows.where("__ts_ms IS NOT NULL")
        rows.write.parquet(str(tmp_path / f"landed/{table}.parquet"))
    for name, total in serving.TOTALS.items():
        mart = getattr(serving.marts, name)(spark, str(tmp_path / "landed"))
        by_hour = {r.hour_ts: (r.rows, r.total) for r in mart.groupBy("hour_ts").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(total).alias("total")).collect()}
        assert by_hour == {r.hour_ts: (r.rows, r.total) for r in got if r.mart_name == name}
        assert by_hour


def test_snapshots_hold_the_versions_of_their_instant(spark, data_dir):
    source, instants = f"{data_dir}/sf0.001", ["2025-03-05 06:00:00", "2025-03-08", "2025-03-08"]
    got = vault.vault_snapshots(spark, source, instants)
    keys = sorted((r.entity, r.key_value, r.snapshot_ts, r.valid_from) for r in got.collect())
    tables = vault.load_vault(spark, source, tuple(vault.SATELLITES))
    expected = []
    for spec in vault.SATELLITES.values():
        for r in tables[spec.table].collect():
            for at in {vault.utc_instant(t).replace(tzinfo=None) for t in instants}:
                if r.valid_from <= at and (r.valid_to is None or at < r.valid_to):
                    expected.append((spec.entity, str(r[spec.key]), at, r.valid_from))
    assert keys == sorted(expected)
