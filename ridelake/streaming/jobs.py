"""Structured Streaming jobs.

Each job is a function of a stream, a warehouse and the name of the job's
folder there: ``land_gps(stream_topic(...), warehouse, "gps")``. Checkpoint and
sinks lie in that folder, so the next run under the same name goes on where the
last one stopped. Jobs run with ``availableNow``: they process what is available
and stop, as a scheduled job would. Sinks are either Spark's exactly-once file
sink or ``foreachBatch`` merges that are idempotent, so a replayed micro-batch
changes nothing.

The ``stream_*`` functions run a job over a landed log from its beginning. They
cut the log into files, which the job takes one by one, and use a new folder
each time.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridelake.functions.columns import in_vault_range, parse_rfc3339
from ridelake.model import CDC_ENTITIES, POSITIONS_TABLE, SATELLITES, TOPIC_TABLE
from ridelake.plans.incremental import MOST_FOLDERS, SatelliteLoader
from ridelake.session import ensure_utc
from ridelake.sources import messages as msg
from ridelake.sources.store import Ledger, Warehouse
from ridelake.sources.tables import conform_changes, read_table

log = logging.getLogger(__name__)


# A log is streamed in at least so many micro-batches, of about so many bytes.
LEAST_BATCHES = 8
BATCH_BYTES = 256 << 20


def replay(spark: SparkSession, source_dir: str, table: str, order: str,
           job: str) -> tuple[DataFrame, Warehouse, str]:
    """A landed log as a stream in the ``order`` of its rows, with the warehouse
    and the name of a new folder for the job that takes it. The number of
    micro-batches follows the size of the log."""
    ensure_utc(spark)
    wh = Warehouse.for_source(spark, source_dir)
    name = f"streams/{job}-{uuid.uuid4().hex[:12]}"
    df = read_table(spark, source_dir, table)
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    files = max(LEAST_BATCHES, -(-size // BATCH_BYTES))
    folder = wh.path(f"{name}/input")
    df.repartitionByRange(files, order).sortWithinPartitions(order).write.parquet(folder)
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    return stream, wh, name


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _land(rows: DataFrame, wh: Warehouse, name: str, sink: str, partition_by: tuple[str, ...] = (),
          **trigger) -> StreamingQuery:
    """Starts to append a stream to a folder of Parquet files, each row once."""
    writer = rows.writeStream.format("parquet").option("checkpointLocation", wh.path(f"{name}/checkpoints/{sink}"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**trigger or {"availableNow": True}).start(wh.path(f"{name}/{sink}"))


def _merge(rows: DataFrame, wh: Warehouse, name: str, merge, mode: str = "append") -> None:
    """Hands what is available to ``merge`` (batch, batch id), batch by batch."""
    _drain(rows.writeStream.outputMode(mode).foreachBatch(merge)
           .option("checkpointLocation", wh.path(f"{name}/checkpoints/merge"))
           .trigger(availableNow=True).start())


def land_gps(messages: DataFrame, wh: Warehouse, name: str) -> DataFrame:
    """GPS messages landed as decoded position rows, each message once,
    partitioned by event day; rejects go to their own sink. Returns all rows
    landed so far."""
    gps = msg.flat_gps(msg.decode_gps(messages)).withColumn("day", F.to_date("event_time"))
    gps_log = messages.where((F.col("topic") == F.lit(msg.GPS_TOPIC)) & F.col("value").isNotNull())
    bad = msg.parsed(gps_log).withColumn("reason", msg.gps_reason()).where(
        F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", F.col("value").cast("string").alias("raw_value"))
    landed = _land(gps, wh, name, "landed", ("day",))
    rejected = _land(bad, wh, name, "rejects")
    _drain(landed)
    _drain(rejected)
    return wh.spark.read.schema(gps.schema).parquet(wh.path(f"{name}/landed")).drop("day")


def stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """GPS messages landed continuously as decoded position rows."""
    return land_gps(*replay(spark, source_dir, TOPIC_TABLE, "offset", "gps_ingest")).select(
        "partition", "offset", "event_id", "vehicle_id", "route_number", "event_time",
        "latitude", "longitude", "speed_kmh", "passengers_estimated")


def stream_ingest_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment-change stream stopped after its first micro-batch and
    restarted from the checkpoint; the sink holds every message once."""
    messages, wh, name = replay(spark, source_dir, TOPIC_TABLE, "offset", "payments_restart")
    rows = msg.typed_changes(msg.decode_changes(messages, "payments"), "payments")
    first = _land(rows, wh, name, "landed", processingTime="1 second")
    while first.isActive and not first.recentProgress:  # until a micro-batch is committed
        time.sleep(0.2)
    first.stop()
    if first.exception() is not None:
        raise first.exception()
    _drain(_land(rows, wh, name, "landed"))
    return spark.read.schema(rows.schema).parquet(wh.path(f"{name}/landed")).select(
        "partition", "offset", "payment_id", "ride_id", "amount", "status", "created_at", "op",
        "change_time")


def load_rides(ride_changes: DataFrame, wh: Warehouse, name: str) -> DataFrame:
    """Ride changes applied to a ride satellite; returns the satellite."""
    loader = SatelliteLoader(wh, SATELLITES["s_rides"], f"{name}/vault")
    _merge(ride_changes, wh, name,
           lambda batch, batch_id: loader.merge(conform_changes(batch, CDC_ENTITIES["rides"])))
    return loader.current(conform_changes(wh.spark.createDataFrame([], ride_changes.schema), CDC_ENTITIES["rides"]).schema)


def stream_vault_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ride changes applied to the ride satellite micro-batch by micro-batch."""
    return load_rides(*replay(spark, source_dir, CDC_ENTITIES["rides"].table, "msg_offset", "ride_vault")).select(
        "ride_id", "start_time", "end_time", "fare_amount", "valid_from", "valid_to",
        "is_current")


def _timed(positions: DataFrame) -> DataFrame:
    return positions.withColumn("event_time", parse_rfc3339("event_type"))


def last_positions(positions: DataFrame, wh: Warehouse, name: str) -> DataFrame:
    """Latest known position per vehicle, kept in streaming state and upserted
    into a serving table keyed by vehicle, which is returned."""
    rows = _timed(positions).where(F.col("vehicle_id").isNotNull() & in_vault_range("event_time"))
    latest = rows.groupBy("vehicle_id").agg(F.max(F.struct(
        "event_time", "msg_offset", "event_id",
        F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"), "speed_kmh")).alias("p"))
    table = f"{name}/serving"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select("vehicle_id", "p")
        if wh.exists(table):
            fresh = wh.read(table).unionByName(fresh).groupBy("vehicle_id").agg(F.max("p").alias("p"))
        wh.replace(table, fresh)

    _merge(latest, wh, name, upsert, "update")
    return wh.read(table)


def stream_vehicle_last_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest known position per vehicle."""
    return last_positions(*replay(spark, source_dir, POSITIONS_TABLE, "msg_offset", "last_position")).select(
        "vehicle_id", "p.event_id", "p.event_time", "p.latitude", "p.longitude",
        "p.speed_kmh", "p.msg_offset")


def count_route_events(positions: DataFrame, wh: Warehouse, name: str, buckets: int = 64) -> DataFrame:
    """Distinct GPS events and mean speed per reported route number in
    five-minute event-time windows.

    State: the first delivery (smallest offset) of every event id, divided by a
    hash bucket of the id, and changes of the window counts. Each micro-batch
    turns events whose first delivery changed into such changes (minus the old
    row, plus the new one) and adds those events to their buckets; a bucket of
    many parts is merged. Both are
    committed together with the batch id, so that a batch that is cut off
    leaves nothing and one that is replayed isn't counted again. Late rows
    still count; nothing is dropped.
    """
    rows = _timed(positions).where(F.col("event_id").isNotNull() & F.col("route_number").isNotNull()
                                   & in_vault_range("event_time")).select(
        "event_id", "msg_offset", "route_number",
        F.window("event_time", "5 minutes").start.alias("window_start"), "speed_kmh")
    ledger = Ledger(wh, f"{name}/windows")
    first = F.struct("msg_offset", "route_number", "window_start", "speed_kmh")
    window = ["window_start", "route_number"]

    def contributions(f: str, df: DataFrame, sign: int) -> DataFrame:
        speed = F.col(f"{f}.speed_kmh")
        return df.select(
            *[F.col(f"{f}.{c}").alias(c) for c in window], F.lit(sign).alias("events"),
            (F.lit(sign) * F.coalesce(speed, F.lit(0.0))).alias("speed_sum"),
            (F.lit(sign) * speed.isNotNull().cast("int")).alias("speed_n"))

    def summed(df: DataFrame) -> DataFrame:
        return df.groupBy(*window).agg(*[F.sum(c).alias(c) for c in ("events", "speed_sum", "speed_n")])

    bucket = F.pmod(F.xxhash64("event_id"), F.lit(buckets)).cast("int")
    first_schema = rows.groupBy("event_id").agg(F.min(first).alias("f")).schema
    counts = StructType.fromDDL("window_start timestamp, route_number string, events bigint, speed_sum double, speed_n bigint")

    def merge(batch: DataFrame, batch_id: int) -> None:
        state = ledger.state()
        if batch_id <= state.get("batch", -1):
            return
        firsts = batch.groupBy("event_id").agg(F.min(first).alias("f"))
        # At most ``buckets`` values.
        touched = [str(r[0]) for r in firsts.select(bucket).distinct().collect()]
        known = ledger.read(state, "first_deliveries", first_schema, touched).groupBy("event_id").agg(F.min("f").alias("old"))
        changed = firsts.join(known, "event_id", "left").where(
            F.col("old").isNull() | (F.col("f.msg_offset") < F.col("old.msg_offset")))
        tables = {t: dict(state["tables"].get(t, {})) for t in ("first_deliveries", "counts")}
        written = {b: [folder] for b, folder in ledger.write("first_deliveries", changed.withColumn("bucket", bucket), ["bucket"]).items()}
        changed = ledger.read({"tables": {"first_deliveries": written}}, "first_deliveries", changed.schema)
        made = summed(contributions("f", changed, 1).unionByName(
            contributions("old", changed.where(F.col("old").isNotNull()), -1)))
        tables["first_deliveries"] |= {b: [*tables["first_deliveries"].get(b, []), *folders] for b, folders in written.items()}
        full = [b for b, folders in tables["first_deliveries"].items() if len(folders) > MOST_FOLDERS]
        if full:
            firsts = ledger.read({"tables": tables}, "first_deliveries", first_schema, full).groupBy("event_id").agg(F.min("f").alias("f"))
            merged = ledger.write("first_deliveries", firsts.withColumn("bucket", bucket), ["bucket"])
            tables["first_deliveries"] |= {b: [folder] for b, folder in merged.items()}
        # The changes of all batches are added up once there are many of them.
        crowded = len(tables["counts"]) >= MOST_FOLDERS
        if crowded:
            made, tables["counts"] = summed(made.unionByName(ledger.read(state, "counts", counts))), {}
        written = ledger.write("counts", made.withColumn("batch", F.lit(batch_id)), ["batch"])
        tables["counts"] |= {b: [folder] for b, folder in written.items()}
        ledger.commit({"tables": tables, "batch": batch_id})

    _merge(rows, wh, name, merge)
    return summed(ledger.read(ledger.state(), "counts", counts)).where(F.col("events") > 0).select(
        *window, "events", (F.col("speed_sum") / F.when(F.col("speed_n") > 0, F.col("speed_n"))).alias("avg_speed_kmh"))


def stream_route_events_5min(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct GPS events and mean speed per route number and five minutes."""
    return count_route_events(*replay(spark, source_dir, POSITIONS_TABLE, "msg_offset", "route_5min"))


LATE_SEC = 300.0


def monitor_lag(positions: DataFrame, wh: Warehouse, name: str, alert_share: float = 0.05) -> DataFrame:
    """GPS delivery delay per arrival hour: events, late events (over five
    minutes), worst lag and events from clocks running ahead. Hours whose
    late share exceeds ``alert_share`` are logged as alerts."""
    rows = _timed(positions).where(F.col("event_time").isNotNull()).withColumn(
        "lag_sec", (F.unix_micros("msg_timestamp") - F.unix_micros("event_time")) / F.lit(1e6))
    hourly = rows.groupBy(F.date_trunc("hour", "msg_timestamp").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag_sec") > F.lit(LATE_SEC)).alias("late_events"),
        F.max("lag_sec").alias("max_lag_sec"),
        F.count_if(F.col("lag_sec") < 0).alias("negative_lag_events"),
    )
    table = f"{name}/serving"
    alerted: set = set()

    def publish(batch: DataFrame, batch_id: int) -> None:
        stored = wh.replace(table, batch)
        # One row per arrival hour over the share: a handful of rows at most.
        alerts = stored.where(F.col("late_events") > F.col("events") * F.lit(alert_share))
        for r in alerts.select("arrival_hour", "events", "late_events").collect():
            if r["arrival_hour"] not in alerted:
                alerted.add(r["arrival_hour"])
                log.warning("late GPS deliveries: %s late of %s in hour %s",
                            r["late_events"], r["events"], r["arrival_hour"])

    _merge(hourly, wh, name, publish, "complete")
    return wh.read(table)


def stream_arrival_lag_monitor(spark: SparkSession, source_dir: str,
                               alert_share: float = 0.05) -> DataFrame:
    """GPS delivery delay per arrival hour, with alerts in the log."""
    return monitor_lag(*replay(spark, source_dir, POSITIONS_TABLE, "msg_offset", "arrival_lag"), alert_share)
