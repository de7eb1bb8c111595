"""Ride and payment analytics over the current state of the change logs:
revenue, payment outcomes, unpaid and double-charged rides, settlement
delays, durations, rider activity and retention, top routes, history of
fares, assignments and city moves, and state reconstruction.

Current state is taken per key by aggregation (``max`` of a struct led by
the change time), which combines map-side; per-ride payment figures are
aggregated before they meet the rides, so no join side repeats a key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.columns import hour_bucket, micros_to_ts, millis_to_ts, seconds_between, utc_instant
from ridelake.model import CDC_ENTITIES, SATELLITES
from ridelake.operators.history import (
    change_points,
    latest_per_key_time,
    state_as_of,
    with_bucket,
    with_neighbours,
)
from ridelake.operators.quantiles import exact_percentiles
from ridelake.operators.vault import latest_links, link_rows, satellite_rows
from ridelake.model import LINKS
from ridelake.session import ensure_utc
from ridelake.sources.tables import changes, read_table

SUCCESS = "success"


def deduped(spark: SparkSession, source_dir: str, entity: str, key: str) -> DataFrame:
    """Conformed changes with one row per key and change time (greatest
    offset wins)."""
    ensure_utc(spark)
    return latest_per_key_time(changes(spark, source_dir, entity), [key], "change_time")


def current_state(dedup: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Keys whose last change is not a delete, with ``attrs`` of that change."""
    last = dedup.groupBy(key).agg(
        F.max(F.struct("change_time", "is_deleted", *attrs)).alias("__l"))
    return last.where(~F.col("__l.is_deleted")).select(
        key, *[F.col(f"__l.{a}").alias(a) for a in attrs],
        F.col("__l.change_time").alias("change_time"))


def live_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides whose last change is not a delete, with their current values."""
    d = deduped(spark, source_dir, "rides", "ride_id")
    return current_state(d, "ride_id", ["user_id", "route_id", "vehicle_id", "start_time",
                                        "end_time", "fare_amount"])


def live_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments whose last change is not a delete, with their current values."""
    d = deduped(spark, source_dir, "payments", "payment_id")
    return current_state(d, "payment_id", ["ride_id", "user_id", "amount", "payment_method",
                                           "status", "created_at"])


def _is_success() -> F.Column:
    return F.col("status") == F.lit(SUCCESS)


def payments_per_ride(payments: DataFrame) -> DataFrame:
    """Per ride id: payment count, successful count and successful amount,
    and the status of the latest-created payment."""
    s = _is_success()
    return payments.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(s).alias("success_payments"),
        F.sum(F.when(s, F.col("amount"))).alias("success_amount"),
        F.max(F.struct("created_at", "payment_id", "status")).alias("__last"),
    )


def route_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides, paid rides and successful revenue per route and day of start."""
    rides = live_rides(spark, source_dir).where(F.col("route_id").isNotNull())
    per_ride = payments_per_ride(live_payments(spark, source_dir))
    r = rides.join(per_ride, "ride_id", "left")
    return r.groupBy("route_id", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("success_payments") > 0).alias("paid_rides"),
        F.coalesce(F.sum("success_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


def payment_method_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment outcomes per method and day of creation."""
    p = live_payments(spark, source_dir)
    st = F.col("status")
    return p.groupBy(F.to_date("created_at").alias("day"), "payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(st == F.lit("success")).alias("success"),
        F.count_if(st == F.lit("failed")).alias("failed"),
        F.count_if(st == F.lit("pending")).alias("pending"),
        F.count_if(~F.coalesce(st.isin("success", "failed", "pending"), F.lit(False)))
        .alias("other"),
        F.coalesce(F.sum(F.when(st == F.lit("success"), F.col("amount"))), F.lit(0))
        .cast("decimal(20,2)").alias("success_amount"),
    )


def unpaid_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished rides with no successful payment."""
    rides = live_rides(spark, source_dir).where(F.col("end_time").isNotNull())
    per_ride = payments_per_ride(live_payments(spark, source_dir))
    r = rides.join(per_ride, "ride_id", "left")
    return r.where(F.coalesce(F.col("success_payments"), F.lit(0)) == 0).select(
        "ride_id", "user_id", "route_id", "start_time", "end_time", "fare_amount",
        F.coalesce(F.col("payments"), F.lit(0)).alias("payments"),
        F.col("__last.status").alias("last_status"),
    )


def multi_payment_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides charged successfully more than once."""
    ok = live_payments(spark, source_dir).where(_is_success() & F.col("ride_id").isNotNull())
    per = ok.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("success_payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("charged"),
        F.min("created_at").alias("first_charge"),
        F.max("created_at").alias("last_charge"),
    ).where(F.col("success_payments") >= 2)
    d = deduped(spark, source_dir, "rides", "ride_id")
    last = d.groupBy("ride_id").agg(
        F.max(F.struct("change_time", "is_deleted")).alias("__l"),
        F.max(F.when(~F.col("is_deleted"), F.struct("change_time", "fare_amount"))).alias("__n"),
    ).select("ride_id", F.when(~F.col("__l.is_deleted"), F.col("__n.fare_amount"))
             .alias("fare_amount"))
    return per.join(last, "ride_id", "inner").select(
        "ride_id", "success_payments", "charged", "fare_amount", "first_charge", "last_charge")


def payment_settlement_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long pending payments took to settle, and how they ended."""
    d = deduped(spark, source_dir, "payments", "payment_id")
    pending = F.col("status") == F.lit("pending")
    first = d.where(pending).groupBy("payment_id").agg(
        F.min("change_time").alias("pending_since"))
    later = d.join(first, "payment_id", "inner").where(
        (F.col("change_time") > F.col("pending_since")) & ~pending.eqNullSafe(F.lit(True)))
    settled = later.groupBy("payment_id").agg(
        F.min(F.struct("change_time", "status")).alias("__s"))
    out = first.join(settled, "payment_id", "left")
    return out.select(
        "payment_id", "pending_since",
        F.col("__s.change_time").alias("settled_at"),
        F.when(F.col("__s").isNull(), F.lit("pending")).otherwise(F.col("__s.status"))
        .alias("final_status"),
        seconds_between("pending_since", F.col("__s.change_time")).alias("delay_sec"),
    )


def ride_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration distribution per route, over non-negative durations."""
    r = live_rides(spark, source_dir).where(F.col("route_id").isNotNull()).withColumn(
        "d", seconds_between("start_time", "end_time"))
    ok = F.when(F.col("d") >= 0, F.col("d"))
    counts = r.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count("d").alias("finished"),
        F.count_if(F.col("d") < 0).alias("negative"),
        F.avg(ok).alias("avg_sec"),
    )
    # Durations are microsecond-precise: exact percentiles without a
    # per-route in-memory map of distinct values.
    pct = exact_percentiles(r.select("route_id", ok.alias("d")), ["route_id"], "d",
                            {"p50_sec": 0.5, "p95_sec": 0.95})
    return counts.join(pct, "route_id", "left").select(
        "route_id", "rides", "finished", "negative", "avg_sec", "p50_sec", "p95_sec")


def active_riders_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides, riders and first-time riders per day."""
    r = live_rides(spark, source_dir).withColumn("day", F.to_date("start_time")).where(
        F.col("day").isNotNull())
    daily = r.groupBy("day").agg(F.count(F.lit(1)).alias("rides"),
                                 F.count_distinct("user_id").alias("riders"))
    first = r.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.to_date(F.min("start_time")).alias("day"))
    new = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_riders"))
    return daily.join(new, "day", "left").select(
        "day", "rides", "riders", F.coalesce("new_riders", F.lit(0)).alias("new_riders"))


def rider_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the users whose first ride fell on a day, how many ride again on
    each later day."""
    r = live_rides(spark, source_dir).where(
        F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
    user_days = r.select("user_id", F.to_date("start_time").alias("day")).distinct()
    cohort = user_days.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    sizes = cohort.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = user_days.join(cohort, "user_id").select(
        "cohort_day", F.datediff("day", "cohort_day").alias("day_offset"), "user_id")
    counts = active.groupBy("cohort_day", "day_offset").agg(F.count(F.lit(1)).alias("riders"))
    return counts.join(sizes, "cohort_day").select(
        "cohort_day", "day_offset", "riders", "cohort_size")


def top_routes_daily(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` busiest routes of each day (ties by route id)."""
    r = live_rides(spark, source_dir).where(
        F.col("route_id").isNotNull() & F.col("start_time").isNotNull())
    per = r.groupBy(F.to_date("start_time").alias("day"), "route_id").agg(
        F.count(F.lit(1)).alias("rides"))
    w = Window.partitionBy("day").orderBy(F.desc("rides"), F.asc("route_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("day", "rank", "route_id", "rides")


def user_ride_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rider: rides, routes used, first and last ride, amount paid."""
    rides = live_rides(spark, source_dir).where(F.col("user_id").isNotNull())
    per_ride = payments_per_ride(live_payments(spark, source_dir)).select(
        "ride_id", "success_amount")
    r = rides.join(per_ride, "ride_id", "left")
    return r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_distinct("route_id").alias("routes"),
        F.min("start_time").alias("first_ride"),
        F.max("start_time").alias("last_ride"),
        F.coalesce(F.sum("success_amount"), F.lit(0)).cast("decimal(20,2)").alias("paid"),
    )


def approx_uniq_riders_hourly(spark: SparkSession, source_dir: str,
                              rsd: float = 0.01) -> DataFrame:
    """Approximate distinct riders per route and hour (HyperLogLog++)."""
    r = live_rides(spark, source_dir).where(F.col("route_id").isNotNull())
    return r.groupBy(hour_bucket("start_time").alias("hour_ts"), "route_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_riders"))


# ----------------------------------------------------------------------------
# Histories


def route_assignment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intervals during which each vehicle served each route."""
    d = deduped(spark, source_dir, "vehicles", "vehicle_id").select(
        "vehicle_id", "route_id", "change_time", "is_deleted")
    pts = change_points(d, ["vehicle_id"], "change_time", ["route_id", "is_deleted"])
    return pts.where(~F.col("is_deleted") & F.col("route_id").isNotNull()).select(
        "vehicle_id", "route_id", F.col("change_time").alias("valid_from"), "valid_to")


def fare_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every base-fare change of every route, with old and new fare."""
    d = deduped(spark, source_dir, "routes", "route_id").where(~F.col("is_deleted")).select(
        "route_id", "base_fare", "change_time")
    n = with_neighbours(with_bucket(d, "change_time"), ["route_id"], ["change_time"],
                        ["base_fare"], prev=True)
    changed = n.where(F.col("prev_change_time").isNotNull()
                      & ~F.col("base_fare").eqNullSafe(F.col("prev_base_fare")))
    old, new = F.col("prev_base_fare"), F.col("base_fare")
    pct = F.when(old != 0, (new - old).cast("double") / old.cast("double") * F.lit(100.0))
    return changed.select("route_id", F.col("change_time").alias("changed_at"),
                          old.alias("old_fare"), new.alias("new_fare"), pct.alias("pct_change"))


def user_city_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rider moves between cities (trimmed, case-folded), from user history."""
    d = deduped(spark, source_dir, "users", "user_id").where(~F.col("is_deleted")).select(
        "user_id", F.lower(F.trim("city")).alias("city"), "change_time")
    n = with_neighbours(with_bucket(d, "change_time"), ["user_id"], ["change_time"], ["city"])
    moves = n.where(F.col("prev_city").isNotNull() & F.col("city").isNotNull()
                    & (F.col("prev_city") != F.col("city")))
    return moves.groupBy(F.col("prev_city").alias("from_city"), F.col("city").alias("to_city")).agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users"))


def route_number_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route numbers shared by several current routes, ignoring case and blanks."""
    d = deduped(spark, source_dir, "routes", "route_id")
    cur = current_state(d, "route_id", ["route_number"]).where(F.col("route_number").isNotNull())
    g = cur.groupBy(F.lower(F.trim("route_number")).alias("number_key")).agg(
        F.count(F.lit(1)).alias("routes"),
        F.array_sort(F.collect_list("route_id")).alias("route_ids"),
        F.count_distinct("route_number").alias("spellings"),
    )
    return g.where(F.col("routes") >= 2)


def _satellite(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    spec = SATELLITES[name]
    ensure_utc(spark)
    return satellite_rows(spec, changes(spark, source_dir, spec.entity))


def current_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each route's current version and the time it began."""
    s = _satellite(spark, source_dir, "s_routes").where("is_current")
    return s.select("route_id", "route_number", "vehicle_type", "base_fare", "valid_from")


AS_OF_DEFAULT = dt.datetime(2025, 3, 6, 12, 0, 0)


def users_as_of(spark: SparkSession, source_dir: str,
                as_of: dt.datetime | str = AS_OF_DEFAULT) -> DataFrame:
    """The users table as it stood at ``as_of`` (UTC)."""
    at = F.lit(utc_instant(as_of)).cast("timestamp")
    s = _satellite(spark, source_dir, "s_users")
    return state_as_of(s, at).select("user_id", "name", "email", "created_at", "city",
                                     "valid_from")


def vehicle_current_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest route assignment per vehicle and since when it holds."""
    ensure_utc(spark)
    link = link_rows(LINKS["l_route_vehicle"], changes(spark, source_dir, "vehicles"))
    return latest_links(link, "vehicle_id", ["route_id"]).select(
        "vehicle_id", "route_id", F.col("load_date").alias("since"))


def ride_change_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ride change log with one row for each ride and change time, numbered
    in time order within the ride; of redelivered rows the last one counts.

    Rows are numbered inside time buckets, to which the number of the ride's
    rows in earlier buckets is added, so a ride with very many changes is
    spread over many tasks.
    """
    ensure_utc(spark)
    landed = read_table(spark, source_dir, CDC_ENTITIES["rides"].table).select(
        "ride_id", millis_to_ts("__ts_ms").alias("change_time"), F.col("__op").alias("op"), "user_id",
        "route_id", "vehicle_id", micros_to_ts("start_time").alias("start_time"),
        micros_to_ts("end_time").alias("end_time"), "fare_amount", "msg_offset")
    kept = with_bucket(latest_per_key_time(landed, ["ride_id"], "change_time"), "change_time")
    bucket = kept.columns[-1]
    earlier = Window.partitionBy("ride_id").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = kept.groupBy("ride_id", bucket).agg(F.count(F.lit(1)).alias("n")).select(
        F.col("ride_id").alias("__ride"), F.col(bucket).alias("__in"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"))
    same = kept.ride_id.eqNullSafe(before["__ride"]) & kept[bucket].eqNullSafe(before["__in"])
    place = F.row_number().over(Window.partitionBy("ride_id", bucket).orderBy("change_time"))
    return kept.withColumn("__place", place).join(before, same).select(
        "ride_id", "change_time", (F.col("__before") + F.col("__place")).cast("int").alias("seq"), "op",
        "user_id", "route_id", "vehicle_id", "start_time", "end_time", "fare_amount", "msg_offset")
