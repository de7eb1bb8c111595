"""GPS analytics: de-duplication, load factors, silences, trip segments,
transmitter and reading anomalies, and route mismatches.

A vehicle can send a large share of all events (and resend old ones), so
per-vehicle sequencing is split into time buckets (see
``operators.history``) and per-event choices are aggregations that combine
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.columns import hour_bucket, in_vault_range, parse_rfc3339
from ridelake.model import POSITIONS_TABLE
from ridelake.operators.history import (
    carry_forward_max,
    interval_join,
    latest_per_key_time,
    state_intervals,
    with_bucket,
    with_neighbours,
)
from ridelake.session import ensure_utc
from ridelake.sources.tables import changes, read_table

EVENT_FIELDS = ["vehicle_id", "route_number", "event_type", "coordinates", "speed_kmh",
                "passengers_estimated"]


def first_deliveries(rows: DataFrame) -> DataFrame:
    """One row per event id from its first delivery (smallest offset) among
    ``rows``, with ``event_time`` parsed and ``deliveries`` counting its rows.

    Callers filter ``rows`` first: the first delivery is chosen among the
    rows a job accepts.
    """
    first = rows.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.min(F.struct("msg_offset", *EVENT_FIELDS)).alias("__f"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return first.select(
        "event_id", *[F.col(f"__f.{c}").alias(c) for c in EVENT_FIELDS],
        F.col("__f.msg_offset").alias("first_offset"), "deliveries",
        parse_rfc3339(F.col("__f.event_type")).alias("event_time"),
    )


def accepted_events(positions: DataFrame, in_range: bool = False,
                    with_route_number: bool = False) -> DataFrame:
    """First deliveries among rows with an event id, a vehicle and a
    parseable event time (optionally inside the stored range, optionally
    with a reported route number)."""
    t = parse_rfc3339("event_type")
    cond = F.col("event_id").isNotNull() & F.col("vehicle_id").isNotNull() & t.isNotNull()
    if in_range:
        cond = cond & in_vault_range(t)
    if with_route_number:
        cond = cond & F.col("route_number").isNotNull()
    return first_deliveries(positions.where(cond))


def _positions(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, source_dir, POSITIONS_TABLE)


def position_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The GPS log reduced to one row per event (its first delivery)."""
    first = first_deliveries(_positions(spark, source_dir))
    return first.select(
        "event_id", "vehicle_id", "route_number", "event_time",
        F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"),
        "speed_kmh", "passengers_estimated", "first_offset", "deliveries",
    )


def vehicle_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle change states (per change time the greatest offset wins), each
    valid until the vehicle's next change."""
    ch = changes(spark, source_dir, "vehicles").select(
        "vehicle_id", "route_id", "capacity", "change_time", "is_deleted", "msg_offset")
    dedup = latest_per_key_time(ch, ["vehicle_id"], "change_time").drop("msg_offset")
    return state_intervals(dedup, ["vehicle_id"], "change_time")


def route_states(spark: SparkSession, source_dir: str) -> DataFrame:
    ch = changes(spark, source_dir, "routes").select(
        "route_id", "route_number", "change_time", "is_deleted", "msg_offset")
    dedup = latest_per_key_time(ch, ["route_id"], "change_time").drop("msg_offset")
    return state_intervals(dedup, ["route_id"], "change_time")


def _timed_events(spark: SparkSession, source_dir: str, **accept) -> DataFrame:
    return accepted_events(_positions(spark, source_dir), **accept)


def _with_capacity(spark: SparkSession, source_dir: str, events: DataFrame) -> DataFrame:
    """Events with ``capacity``, that of their vehicle's last change by then.

    Changes stand among the events in time order and carry their capacity
    forward, hour by hour, so a vehicle with very many events is spread over
    many tasks, as it isn't in a join on the vehicle."""
    state = F.struct("change_time", "msg_offset", F.when(~F.col("is_deleted"), F.col("capacity")).alias("capacity"))
    changed = changes(spark, source_dir, "vehicles").select(
        "vehicle_id", F.col("change_time").alias("at"), F.lit(0).alias("is_event"), state.alias("state"))
    both = events.select("vehicle_id", F.col("event_time").alias("at"), F.lit(1).alias("is_event"),
                         F.struct(*events.columns).alias("event")).unionByName(changed, allowMissingColumns=True)
    carried = carry_forward_max(with_bucket(both, "at"), ["vehicle_id"], ["at", "is_event"], "state", "last")
    return carried.where("is_event = 1").select("event.*", F.col("last.capacity").alias("capacity"))


def vehicle_load_factor_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean passengers and mean passengers/capacity per vehicle and hour, with
    the capacity in effect at each event."""
    ev = _with_capacity(spark, source_dir, _timed_events(spark, source_dir))
    cap = F.when(F.col("capacity") != 0, F.col("capacity"))
    ratio = F.col("passengers_estimated") / cap
    return ev.groupBy("vehicle_id", hour_bucket("event_time").alias("hour_ts")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("passengers_estimated").alias("avg_passengers"),
        F.avg(ratio).alias("load_factor"),
    )


def overcapacity_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events whose passenger estimate exceeds the capacity at that time."""
    ev = _with_capacity(spark, source_dir, _timed_events(spark, source_dir))
    over = ev.where(F.col("passengers_estimated") > F.col("capacity"))
    return over.select(
        "event_id", "vehicle_id", "event_time", "passengers_estimated", "capacity",
        (F.col("passengers_estimated") - F.col("capacity")).alias("excess"),
    )


def gps_silence_gaps(spark: SparkSession, source_dir: str, max_gap_sec: float = 900) -> DataFrame:
    """Silences longer than ``max_gap_sec`` between a vehicle's consecutive
    distinct event times."""
    p = _positions(spark, source_dir)
    times = p.select("vehicle_id", parse_rfc3339("event_type").alias("t")).where(
        F.col("vehicle_id").isNotNull() & in_vault_range("t")
    ).distinct()
    n = with_neighbours(with_bucket(times, "t"), ["vehicle_id"], ["t"], [], prev=False, nxt=True)
    gap = (F.unix_micros("next_t") - F.unix_micros("t")) / F.lit(1e6)
    return n.where(F.col("next_t").isNotNull() & (gap > F.lit(max_gap_sec))).select(
        "vehicle_id", F.col("t").alias("gap_start"), F.col("next_t").alias("gap_end"),
        gap.alias("gap_sec"),
    )


def vehicle_trip_segments(spark: SparkSession, source_dir: str, gap_sec: float = 600) -> DataFrame:
    """A vehicle's events split into segments wherever the time since the
    previous event exceeds ``gap_sec``."""
    ev = _timed_events(spark, source_dir, in_range=True).select(
        "vehicle_id", "event_id", "event_time", "speed_kmh", "passengers_estimated")
    b = with_bucket(ev, "event_time")
    order = ["event_time", "event_id"]
    n = with_neighbours(b, ["vehicle_id"], order, [], prev=True)
    since = (F.unix_micros("event_time") - F.unix_micros("prev_event_time")) / F.lit(1e6)
    starts = n.withColumn(
        "__start", F.when(F.col("prev_event_time").isNull() | (since > F.lit(gap_sec)),
                          F.col("event_time")))
    seg = carry_forward_max(starts, ["vehicle_id"], order, "__start", "segment_start")
    return seg.groupBy("vehicle_id", "segment_start").agg(
        F.max("event_time").alias("segment_end"),
        F.count(F.lit(1)).alias("events"),
        F.avg("speed_kmh").alias("avg_speed_kmh"),
        F.max("passengers_estimated").alias("max_passengers"),
    )


def stuck_transmitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles that resend earlier events, with the share of resent rows."""
    p = _positions(spark, source_dir).where(
        F.col("event_id").isNotNull() & F.col("vehicle_id").isNotNull())
    per = p.groupBy("vehicle_id").agg(
        F.count_distinct("msg_offset").alias("rows"),
        F.count_distinct("event_id").alias("events"),
    ).withColumn("resends", F.col("rows") - F.col("events"))
    return per.where(F.col("resends") > 0).withColumn(
        "resend_share", F.col("resends") / F.col("rows"))


# Reasons a GPS reading is implausible, each with its rule.
ANOMALY_RULES = {
    "negative_speed": "speed_kmh < 0",
    "excess_speed": "speed_kmh > 120",
    "zero_coordinates": "coordinates.latitude = 0 AND coordinates.longitude = 0",
    "missing_coordinates": "coordinates IS NULL OR coordinates.latitude IS NULL "
                           "OR coordinates.longitude IS NULL",
    "bad_time": "__t IS NULL",
    "time_out_of_range": "__t IS NOT NULL AND (__t < TIMESTAMP'2000-01-01 00:00:00' "
                         "OR __t >= TIMESTAMP'2030-01-01 00:00:00')",
}


def gps_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per delivered reading (replays once) and rule it breaks."""
    p = _positions(spark, source_dir).dropDuplicates(["msg_offset"]).withColumn(
        "__t", parse_rfc3339("event_type"))
    flags = [F.when(F.coalesce(F.expr(rule), F.lit(False)), F.lit(name))
             for name, rule in ANOMALY_RULES.items()]
    exploded = p.select("msg_offset", "event_id", "vehicle_id",
                        F.explode(F.filter(F.array(*flags), lambda x: x.isNotNull())).alias("reason"))
    return exploded.select("msg_offset", "reason", "event_id", "vehicle_id")


def gps_route_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events whose reported route number is not the number of the route the
    vehicle was assigned at that time."""
    ev = _timed_events(spark, source_dir, with_route_number=True).select(
        "event_id", "vehicle_id", "event_time", F.col("route_number").alias("reported_number"))
    vs = vehicle_states(spark, source_dir).withColumn(
        "assigned_route_id", F.when(~F.col("is_deleted"), F.col("route_id")))
    ev = interval_join(ev, vs, "vehicle_id", "vehicle_id", "event_time", ["assigned_route_id"])
    rs = route_states(spark, source_dir).withColumn(
        "assigned_number", F.when(~F.col("is_deleted"), F.col("route_number")))
    ev = interval_join(ev, rs, "assigned_route_id", "route_id", "event_time", ["assigned_number"])
    mismatch = F.col("assigned_number").isNull() | (
        F.col("reported_number") != F.col("assigned_number"))
    return ev.where(mismatch).select(
        "event_id", "vehicle_id", "event_time", "reported_number", "assigned_route_id",
        "assigned_number")


def approx_speed_quantiles_hourly(spark: SparkSession, source_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of reported speed per reported
    route number and hour (every delivery counts); rank error at most
    ``1/accuracy`` of the group size."""
    p = _positions(spark, source_dir).withColumn("__t", parse_rfc3339("event_type")).where(
        F.col("route_number").isNotNull() & F.col("speed_kmh").isNotNull()
        & F.col("__t").isNotNull())
    q = F.percentile_approx("speed_kmh", [0.5, 0.95], accuracy)
    return p.groupBy(hour_bucket("__t").alias("hour_ts"), "route_number").agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q")
    ).select("hour_ts", "route_number", "n", F.col("__q")[0].alias("p50"),
             F.col("__q")[1].alias("p95"))
