"""Ingest jobs: from the message log to the lake, and from the lake to the
raw layer; plus the reverse direction (publishing GPS messages and route
snapshots as change messages).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.columns import micros_to_ts, millis_to_ts, parse_rfc3339, utc_instant
from ridelake.model import CDC_ENTITIES, LOAD_SOURCE, GPS_LOAD_SOURCE, POSITIONS_TABLE, TOPIC_TABLE
from ridelake.operators.history import last_row_per_key
from ridelake.session import ensure_utc
from ridelake.sources import messages as msg
from ridelake.sources.store import Ledger, Warehouse
from ridelake.sources.tables import conform_positions, read_table

# ----------------------------------------------------------------------------
# Decoding


def cdc_decode_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ride change messages, wrapped or bare, as typed change rows."""
    ensure_utc(spark)
    landed = msg.decode_changes(read_table(spark, source_dir, TOPIC_TABLE), "rides")
    return msg.typed_changes(landed, "rides")


def cdc_decode_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment change messages, wrapped or bare, as typed change rows."""
    ensure_utc(spark)
    landed = msg.decode_changes(read_table(spark, source_dir, TOPIC_TABLE), "payments")
    return msg.typed_changes(landed, "payments")


def gps_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """GPS messages as flat position rows with the parsed event time."""
    ensure_utc(spark)
    return msg.flat_gps(msg.decode_gps(read_table(spark, source_dir, TOPIC_TABLE)))


def cdc_unwrap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw change envelopes flattened to the row image with op and time."""
    ensure_utc(spark)
    return msg.unwrap_envelopes(read_table(spark, source_dir, TOPIC_TABLE))


def decode_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages of the change and GPS topics that cannot be decoded."""
    return msg.rejects(read_table(spark, source_dir, TOPIC_TABLE))


# ----------------------------------------------------------------------------
# Lake


def change_day(df: DataFrame) -> F.Column:
    return F.to_date(millis_to_ts("__ts_ms"))


def gps_day(df: DataFrame) -> F.Column:
    return F.to_date(parse_rfc3339("event_type"))


# Greater than the number of any topic partition.
PARTITIONS = 1 << 16
ENTITIES = (*CDC_ENTITIES, "positions")


def topic_of(entity: str) -> str:
    return msg.GPS_TOPIC if entity == "positions" else msg.change_topic(entity)


class TopicLake:
    """The lake that topics are landed in, run by run.

    Each run reads the messages after the last offset of every topic
    partition and adds them to one folder per entity, by day. The offsets are
    committed together with the rows, so a run that is repeated or cut off
    neither loses nor repeats a message, and days that the broker has
    forgotten stay. Messages that can't be decoded lie beside the others, with
    a reason. Each message is read and parsed once.
    """

    def __init__(self, wh: Warehouse, name: str = "topic_lake"):
        self.wh, self.ledger = wh, Ledger(wh, name)

    def offsets(self) -> dict[str, dict[str, int]]:
        """The next offset to read, by topic and partition."""
        return self.ledger.state().get("offsets", {})

    def _unread(self, log: DataFrame) -> DataFrame:
        """Messages of the landed topics from the stored offsets on."""
        first = self.wh.spark.createDataFrame(
            [(t, int(p), o) for t, of in self.offsets().items() for p, o in of.items()],
            "topic string, partition int, next long")
        wanted = log.where(F.col("topic").isin(*map(topic_of, ENTITIES)))
        # A row for each topic partition.
        return wanted.join(F.broadcast(first), ["topic", "partition"], "left").where(
            F.col("next").isNull() | (F.col("offset") >= F.col("next"))).drop("next")

    def run(self, log: DataFrame) -> dict[str, int]:
        """Lands what is new in ``log``, which has the columns of a Kafka source;
        returns the number of messages read for each entity."""
        unread = self._unread(log)
        # One row for each topic partition. Messages that arrive from now on are left to the next run.
        ends = unread.groupBy("topic", "partition").agg(
            F.max("offset").alias("last"), F.count(F.lit(1)).alias("messages")).collect()
        if not ends:
            return dict.fromkeys(ENTITIES, 0)
        state = self.ledger.state()
        number = str(state.get("run", 0) + 1)
        tables = {t: dict(parts) for t, parts in state["tables"].items()}
        offsets = {t: dict(of) for t, of in state.get("offsets", {}).items()}
        for e in ends:
            offsets.setdefault(e.topic, {})[str(e.partition)] = e["last"] + 1
        last = self.wh.spark.createDataFrame([(e.topic, e.partition, e["last"]) for e in ends],
                                             "topic string, partition int, last long")
        batch = unread.join(F.broadcast(last), ["topic", "partition"]).where(F.col("offset") <= F.col("last"))

        def land(entity: str) -> None:
            written = self.ledger.write(entity, _decoded(batch, entity), ["rejected", "day"])
            for part, folder in written.items():
                kind = "rejects" if part == "true" else "rows"
                tables.setdefault(f"{entity}/{kind}", {})[number] = [folder]

        read = {entity: sum(e.messages for e in ends if e.topic == topic_of(entity)) for entity in ENTITIES}
        # Independent writes: submitted from several threads, Spark runs them side by side.
        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(land, [e for e, n in read.items() if n]))
        self.ledger.commit({"tables": tables, "offsets": offsets, "run": int(number)})
        return read

    def runs(self) -> list[str]:
        """The numbers of the runs that found messages."""
        return [str(i + 1) for i in range(self.ledger.state().get("run", 0))]

    def _table(self, entity: str, kind: str, runs: list[str] | None) -> DataFrame:
        state = self.ledger.state()
        schema = _decoded(self.wh.spark.createDataFrame([], MESSAGE_COLUMNS), entity).schema
        held = {"tables": {entity: state["tables"].get(f"{entity}/{kind}", {})}}
        return self.ledger.read(held, entity, schema, runs)

    def rows(self, entity: str, runs: list[str] | None = None) -> DataFrame:
        """Landed rows of an entity with ``day`` (a filter on it prunes folders), of all runs or the given ones."""
        return self._table(entity, "rows", runs).drop("reason", "raw_value", "rejected")

    def counts(self, runs: list[str] | None = None) -> dict[str, int]:
        """The number of landed rows of each entity."""
        rows = reduce(DataFrame.unionByName, [self.rows(e, runs).select(F.lit(e).alias("entity")) for e in ENTITIES])
        return dict.fromkeys(ENTITIES, 0) | {r["entity"]: r["count"] for r in rows.groupBy("entity").count().collect()}

    def rejects(self, runs: list[str] | None = None) -> DataFrame:
        """Messages that couldn't be decoded, with the first check that failed."""
        return reduce(DataFrame.unionByName, [
            self._table(e, "rejects", runs).select(F.lit(topic_of(e)).alias("topic"), "partition", "offset", "reason", "raw_value")
            for e in ENTITIES])


MESSAGE_COLUMNS = ("key binary, value binary, topic string, partition int, offset long, "
                   "timestamp timestamp, timestampType int")


def _decoded(messages: DataFrame, entity: str) -> DataFrame:
    """All messages of an entity's topic but tombstones: decoded, or with the reason why not and the text."""
    m = msg.parsed(messages.where((F.col("topic") == F.lit(topic_of(entity))) & F.col("value").isNotNull()))
    gps = entity == "positions"
    m = m.withColumn("reason", msg.gps_reason() if gps else msg.change_reason(entity))
    rejected = F.col("reason").isNotNull()
    rows = m.select(
        "partition", "offset", *(msg.landed_gps_columns() if gps else msg.landed_change_columns(entity)),
        F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_timestamp"), "reason",
        F.when(rejected, F.col("value").cast("string")).alias("raw_value"), rejected.alias("rejected"))
    return rows.withColumn("day", F.when(~F.col("rejected"), gps_day(rows) if gps else change_day(rows)))


def topic_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the change and GPS topics; reports landed rows per entity and day."""
    ensure_utc(spark)
    lake = TopicLake(Warehouse.for_source(spark, source_dir))
    lake.run(read_table(spark, source_dir, TOPIC_TABLE))
    counts = [
        lake.rows(entity).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(entity).alias("entity"), "day", "rows")
        for entity in ENTITIES
    ]
    return reduce(DataFrame.unionByName, counts)


def lake_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes ride, payment and GPS rows to the lake by day and counts what a
    reader of each day partition sees."""
    ensure_utc(spark)
    wh = Warehouse.for_source(spark, source_dir)
    sources = {
        "rides": read_table(spark, source_dir, CDC_ENTITIES["rides"].table),
        "payments": read_table(spark, source_dir, CDC_ENTITIES["payments"].table),
        "positions": read_table(spark, source_dir, POSITIONS_TABLE),
    }
    counts = []
    for entity, df in sources.items():
        day = gps_day(df) if entity == "positions" else change_day(df)
        stored = wh.replace(f"lake_by_day/{entity}", df.withColumn("day", day),
                            partition_by=["day"])
        counts.append(
            stored.groupBy("day").agg(
                F.count(F.lit(1)).alias("rows"),
                F.min("msg_offset").alias("min_offset"),
                F.max("msg_offset").alias("max_offset"),
            ).select(F.lit(entity).alias("entity"), "day", "rows", "min_offset", "max_offset")
        )
    return reduce(DataFrame.unionByName, counts)


def batch_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` ride change rows in log order (a top-n, not a sample)."""
    rides = read_table(spark, source_dir, CDC_ENTITIES["rides"].table)
    return rides.orderBy("msg_offset").limit(n)


# ----------------------------------------------------------------------------
# Raw layer


def _run_ts(run_ts: dt.datetime | str | None) -> dt.datetime:
    if run_ts is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return utc_instant(run_ts).astimezone(dt.timezone.utc)


RAW_COLUMNS = {
    "users": ["user_id", "name", "email", "city", "created_at"],
    "routes": ["route_id", "route_number", "vehicle_type", "base_fare"],
    "vehicles": ["vehicle_id", "route_id", "license_plate", "capacity"],
    "rides": ["ride_id", "user_id", "route_id", "vehicle_id", "start_time", "end_time",
              "fare_amount"],
    "payments": ["payment_id", "ride_id", "user_id", "amount", "payment_method", "status",
                 "created_at"],
}


def raw_rows(landed: DataFrame, entity: str, run: dt.datetime) -> DataFrame:
    """Landed change rows in the raw layout: conformed names, converted times,
    ``op``, ``change_time``, the offset and the audit stamp."""
    e = CDC_ENTITIES[entity]
    cols = []
    for name in RAW_COLUMNS[entity]:
        source = next((k for k, v in e.renames.items() if v == name), name)
        expr = micros_to_ts(source) if source in e.micros else F.col(source)
        cols.append(expr.alias(name))
    return landed.select(
        *cols,
        F.col("__op").alias("op"),
        millis_to_ts("__ts_ms").alias("change_time"),
        "msg_offset",
        F.lit(run).cast("timestamp").alias("upload_timestamp"),
        F.lit(LOAD_SOURCE).alias("load_source"),
    )


def raw_positions(landed: DataFrame, run: dt.datetime) -> DataFrame:
    p = conform_positions(landed)
    return p.select(
        "event_id", "vehicle_id", "route_number", "latitude", "longitude", "speed",
        "passengers_estimated", "event_time", "msg_offset",
        F.lit(run).cast("timestamp").alias("upload_timestamp"),
        F.lit(GPS_LOAD_SOURCE).alias("load_source"),
    )


def append_run(wh: Warehouse, table: str, rows: DataFrame, run: dt.datetime) -> DataFrame:
    """Appends one run's rows to a raw table partitioned by run; rerunning
    the same run replaces that run's partition instead of duplicating it."""
    run_key = run.strftime("%Y%m%dT%H%M%S%f")
    wh.write_partitions(table, rows.withColumn("run_id", F.lit(run_key)), ["run_id"])
    return wh.read_partitioned(table).where(F.col("run_id") == F.lit(run_key)).drop("run_id")


def _raw_job(entity: str):
    def job(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
        ensure_utc(spark)
        run = _run_ts(run_ts)
        wh = Warehouse.for_source(spark, source_dir)
        if entity == "positions":
            rows = raw_positions(read_table(spark, source_dir, POSITIONS_TABLE), run)
        else:
            rows = raw_rows(read_table(spark, source_dir, CDC_ENTITIES[entity].table), entity, run)
        return append_run(wh, f"raw/{entity}", rows, run)

    job.__name__ = f"raw_load_{entity}"
    job.__doc__ = f"Appends landed {entity} rows to the raw {entity} table for one run."
    return job


raw_load_users = _raw_job("users")
raw_load_routes = _raw_job("routes")
raw_load_vehicles = _raw_job("vehicles")
raw_load_rides = _raw_job("rides")
raw_load_payments = _raw_job("payments")
raw_load_positions = _raw_job("positions")


# ----------------------------------------------------------------------------
# Publishing


def event_messages(positions: DataFrame) -> DataFrame:
    """GPS rows serialised back to wire-format messages: unkeyed JSON with
    nested coordinates and explicit nulls, one per offset."""
    rows = positions.where(F.col("event_id").isNotNull()).dropDuplicates(["msg_offset"])
    body = F.struct("event_id", "vehicle_id", "route_number", "event_type", "coordinates",
                    "speed_kmh", "passengers_estimated")
    return rows.select(
        "msg_offset",
        F.lit(None).cast("binary").alias("message_key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )


def event_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_messages(read_table(spark, source_dir, POSITIONS_TABLE))


SNAPSHOT_MS = 1741564800000


def route_snapshot_messages(route_changes: DataFrame, snapshot_ms: int = SNAPSHOT_MS) -> DataFrame:
    """Current routes as snapshot change messages (``__op`` 'r'), decimals
    as two-decimal strings."""
    last = last_row_per_key(route_changes, ["route_id"], ["__ts_ms", "msg_offset"],
                            ["route_number", "vehicle_type", "base_fare", "__op"])
    current = last.where(F.col("__op") != F.lit("d"))
    value = F.struct(
        "route_id", "route_number", "vehicle_type",
        F.col("base_fare").cast("string").alias("base_fare"),
        F.lit("r").alias("__op"), F.lit("routes").alias("__table"),
        F.lit(snapshot_ms).cast("bigint").alias("__ts_ms"),
    )
    return current.select(
        "route_id",
        F.to_json(F.struct("route_id")).alias("key"),
        F.to_json(value, {"ignoreNullFields": "false"}).alias("value"),
    )


def cdc_snapshot(spark: SparkSession, source_dir: str, snapshot_ms: int = SNAPSHOT_MS) -> DataFrame:
    """Snapshot messages of the current routes table."""
    return route_snapshot_messages(
        read_table(spark, source_dir, CDC_ENTITIES["routes"].table), snapshot_ms
    )
