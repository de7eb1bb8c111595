"""Streams that stop and go on: later runs and replayed micro-batches."""

import pytest
from pyspark.sql import functions as F

from ridelake.plans import incremental
from ridelake.sources import messages
from ridelake.sources.store import Ledger, Warehouse
from ridelake.sources.topics import stream_topic
from ridelake.streaming import jobs


def test_a_second_run_lands_only_new_messages(spark, data_dir, tmp_path):
    log = spark.read.parquet(f"{data_dir}/sf0.001/topic_messages.parquet")
    folder = str(tmp_path / "log")

    def run():
        messages_ = stream_topic(spark, folder, messages.GPS_TOPIC, schema=log.schema)
        landed = jobs.land_gps(messages_, Warehouse(spark, "city", str(tmp_path / "warehouse")), "gps")
        return sorted((r.partition, r.offset) for r in landed.select("partition", "offset").collect())

    def decoded(rows):
        return sorted((r.partition, r.offset) for r in messages.decode_gps(rows).select("partition", "offset").collect())

    early = F.col("offset") % 2 == 0
    log.where(early).write.parquet(folder)
    assert run() == decoded(log.where(early))
    log.where(~early).write.mode("append").parquet(folder)
    assert run() == decoded(log)
    assert run() == decoded(log)


class Stopping(Ledger):
    """Fails at one of its writes or commits, as if the job were stopped there; made up for the tests."""

    left = 0

    def _step(self):
        Stopping.left -= 1
        if Stopping.left == 0:
            raise OSError("made-up failure")

    def write(self, table, df, partition_by):
        self._step()
        made = super().write(table, df, partition_by)
        return made

    def commit(self, state):
        self._step()
        super().commit(state)


@pytest.mark.parametrize("job,module,table,order", [
    (jobs.count_route_events, jobs, "vehicle_positions", "msg_offset"),
    (jobs.load_rides, incremental, "ride_changes", "msg_offset"),
])
def test_jobs_stopped_at_any_write_go_on(spark, data_dir, tmp_path, monkeypatch, job, module, table, order):
    events = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
    folder = str(tmp_path / "log")
    events.repartitionByRange(2, order).write.parquet(folder)

    def run(place):
        stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(folder)
        return job(stream, Warehouse(spark, "city", str(tmp_path / place)), "job")

    rows = lambda df: sorted(map(str, df.drop("avg_speed_kmh").collect()))
    whole = rows(run("whole"))
    assert whole
    monkeypatch.setattr(module, "Ledger", Stopping)
    # Stops at each write and commit of the first batch, then of the second.
    for step in (1, 2, 3, 4, 2, 3):
        Stopping.left = step
        with pytest.raises(Exception, match="made-up failure"):
            run("stopped")
    Stopping.left = 0
    assert rows(run("stopped")) == whole


@pytest.mark.parametrize("most,parts", [(16, 3), (2, 1)])
def test_events_counted_before_are_not_written_again(spark, tmp_path, monkeypatch, most, parts):
    monkeypatch.setattr(jobs, "MOST_FOLDERS", most)
    schema = "event_id string, msg_offset bigint, route_number string, event_type string, speed_kmh double"
    event = lambda key, offset, minute, speed: (key, offset, "7", f"2025-03-03T10:{minute:02}:00Z", speed)
    # The last batch has an earlier delivery of event a, in another window.
    for rows in ([event("a", 5, 1, 10.0), event("b", 6, 1, 20.0)], [event("a", 7, 1, 90.0), event("c", 8, 1, None)],
                 [event("a", 1, 6, 30.0), event("d", 9, 6, 40.0)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "log"))
    wh = Warehouse(spark, "city", str(tmp_path / "warehouse"))
    got = jobs.count_route_events(stream, wh, "job", buckets=1).collect()
    assert sorted((r.window_start.minute, r.events, r.avg_speed_kmh) for r in got) == [(0, 2, 20.0), (5, 2, 35.0)]
    assert [len(f) for f in Ledger(wh, "job/windows").state()["tables"]["first_deliveries"].values()] == [parts]
