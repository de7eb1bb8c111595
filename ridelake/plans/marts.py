"""Hourly marts computed from the vault.

* ``mart_route_hourly``: ridership, payments and revenue per route and hour
  of ride start, with route attributes as of the start of the hour.
* ``mart_route_speed_hourly``: speed distribution and passenger load per
  route and hour, from GPS events and each vehicle's current route.
* ``mart_city_kpi_hourly``: rides, riders, vehicles and revenue per rider
  city (at the exact ride start), vehicle type and hour.

Payments are summed per ride, and GPS events counted per vehicle, hour and
speed, before they are joined: map-side aggregation takes the rows of a hot
ride or vehicle together, and no join sees more of them than its key has
rides, or hours and speeds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.columns import hour_bucket, seconds_between
from ridelake.model import POSITIONS_TABLE
from ridelake.operators.history import interval_join
from ridelake.operators.vault import latest_links
from ridelake.plans.vault import load_vault
from ridelake.session import ensure_utc
from ridelake.sources.store import Warehouse
from ridelake.sources.tables import loadable_positions, read_table

SUCCESS = "success"


def _money_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)")


def _mean(c: str, times: str) -> F.Column:
    """Mean of values that stand for ``times`` rows each, as a double from an
    exact sum (decimal ``avg`` rounds to 6 places)."""
    rows = F.sum(F.when(F.col(c).isNotNull(), F.col(times)))
    return (F.sum(F.col(c) * F.col(times)).cast("double") / rows).cast("double")


def current_rides(vault: dict[str, DataFrame]) -> DataFrame:
    """Rides whose last change is not a delete, with the attributes and links
    of their last non-delete change."""
    rides = vault["s_rides"].where("is_current").select(
        "ride_id", "start_time", "end_time", "fare_amount"
    )
    route = latest_links(vault["l_ride_route"], "ride_id", ["route_id"]).select("ride_id", "route_id")
    user = latest_links(vault["l_ride_user"], "ride_id", ["user_id"]).select("ride_id", "user_id")
    vehicle = latest_links(vault["l_ride_vehicle"], "ride_id", ["vehicle_id"]).select(
        "ride_id", "vehicle_id")
    return (
        rides.join(route, "ride_id", "left")
        .join(user, "ride_id", "left")
        .join(vehicle, "ride_id", "left")
    )


def current_payments(vault: dict[str, DataFrame]) -> DataFrame:
    """Payments with the ride of their last non-delete change, and their
    current status and amount (NULL when the last change is a delete)."""
    link = latest_links(vault["l_ride_payment"], "payment_id", ["ride_id"]).where(
        F.col("ride_id").isNotNull())
    sat = vault["s_payments"].where("is_current").select(
        "payment_id", F.col("status").alias("payment_status"),
        F.col("amount").alias("payment_amount"),
    )
    return link.select("payment_id", "ride_id").join(sat, "payment_id", "left")


def ride_payment_facts(rides: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per ride and payment naming it, or one row without payment.

    Written as an inner join plus an anti join against the distinct paid
    ride ids instead of a left join, so that a ride with very many payments
    can be split across tasks by adaptive skew handling.
    """
    paid = rides.join(payments, "ride_id", "inner")
    paid_ids = payments.select("ride_id").distinct()
    unpaid = rides.join(paid_ids, "ride_id", "left_anti").select(
        *rides.columns,
        F.lit(None).cast("string").alias("payment_id"),
        F.lit(None).cast("string").alias("payment_status"),
        F.lit(None).cast("decimal(10,2)").alias("payment_amount"),
    )
    return paid.select(*unpaid.columns).unionByName(unpaid)


def ride_facts_frame(vault: dict[str, DataFrame]) -> DataFrame:
    facts = ride_payment_facts(current_rides(vault), current_payments(vault))
    return facts.select(
        "ride_id", "payment_id", "user_id", "route_id", "vehicle_id", "start_time", "end_time",
        "fare_amount", seconds_between("start_time", "end_time").alias("duration_sec"),
        "payment_status", "payment_amount",
    )


def ride_totals_frame(vault: dict[str, DataFrame]) -> DataFrame:
    """One row per ride with sums over its payments. ``fact_rows`` is the
    number of rows that ``ride_facts_frame`` has for the ride."""
    success = F.col("payment_status") == F.lit(SUCCESS)
    paid = current_payments(vault).groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(success).alias("successes"),
        F.count_if(F.col("payment_status").isNotNull() & ~success).alias("failures"),
        F.sum(F.when(success, F.col("payment_amount"))).alias("revenue"),
    )
    number = {c: F.coalesce(c, F.lit(0)) for c in ("payments", "successes", "failures")}
    return current_rides(vault).join(paid, "ride_id", "left").select(
        "ride_id", "user_id", "route_id", "vehicle_id", "start_time", "fare_amount",
        seconds_between("start_time", "end_time").alias("duration_sec"),
        *[n.alias(c) for c, n in number.items()],
        F.greatest(number["payments"], F.lit(1)).alias("fact_rows"), "revenue",
    )


def route_hourly_frame(vault: dict[str, DataFrame]) -> DataFrame:
    return route_hourly_from_totals(ride_totals_frame(vault), vault)


def route_hourly_from_totals(totals: DataFrame, vault: dict[str, DataFrame]) -> DataFrame:
    """The route mart over given ride totals (rides without a route are left
    out). Means are over ride-payment rows."""
    facts = totals.where(F.col("route_id").isNotNull())
    facts = facts.withColumn("hour_ts", hour_bucket("start_time"))
    facts = interval_join(facts, vault["s_routes"], "route_id", "route_id", "hour_ts",
                          ["route_number", "vehicle_type", "base_fare"])
    return facts.groupBy("hour_ts", "route_id", "route_number", "vehicle_type", "base_fare").agg(
        F.count("ride_id").alias("rides_cnt"),
        F.count_distinct("user_id").alias("uniq_users_cnt"),
        F.sum("payments").alias("payments_cnt"),
        F.sum("successes").alias("success_payments_cnt"),
        F.sum("failures").alias("failed_payments_cnt"),
        _money_sum("revenue").alias("revenue_sum"),
        _mean("fare_amount", "fact_rows").alias("avg_fare"),
        _mean("duration_sec", "fact_rows").alias("avg_ride_duration_sec"),
    )


def newest_events(positions: DataFrame) -> DataFrame:
    """The newest row (latest event time, then greatest offset) of each
    loadable GPS event with a vehicle. ``positions`` are landed GPS rows."""
    loaded = loadable_positions(positions).where(F.col("vehicle_id").isNotNull())
    return loaded.groupBy("event_id").agg(
        F.max(F.struct("event_time", "msg_offset", "vehicle_id", "speed",
                       "passengers_estimated")).alias("__e")
    ).select("event_id", "__e.vehicle_id", "__e.event_time",
             hour_bucket("__e.event_time").alias("hour_ts"), "__e.speed",
             "__e.passengers_estimated")


def vehicle_routes(vault: dict[str, DataFrame]) -> DataFrame:
    """The current route of each vehicle."""
    return latest_links(vault["l_route_vehicle"], "vehicle_id", ["route_id"]).select(
        "vehicle_id", "route_id")


def position_facts_frame(positions: DataFrame, vault: dict[str, DataFrame]) -> DataFrame:
    """The newest row of each GPS event with its vehicle's current route."""
    return newest_events(positions).join(vehicle_routes(vault), "vehicle_id", "left").select(
        "event_id", "vehicle_id", "route_id", "event_time", "hour_ts", "speed",
        "passengers_estimated",
    )


def route_speed_hourly_frame(positions: DataFrame, vault: dict[str, DataFrame]) -> DataFrame:
    """Speeds have two decimals, so even a vehicle with very many events has
    few different ones in an hour; these are joined and weighted."""
    counted = newest_events(positions).groupBy("vehicle_id", "hour_ts", "speed").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("passengers_estimated").alias("passengers"),
        F.count("passengers_estimated").alias("estimates"),
    )
    facts = counted.join(vehicle_routes(vault).where(F.col("route_id").isNotNull()), "vehicle_id")
    facts = interval_join(facts, vault["s_routes"], "route_id", "route_id", "hour_ts",
                          ["route_number", "vehicle_type"])
    speed = F.col("speed").cast("double")
    return facts.groupBy("hour_ts", "route_id", "route_number", "vehicle_type").agg(
        F.sum("events").alias("events_cnt"),
        F.count_distinct("vehicle_id").alias("active_vehicles_cnt"),
        _mean("speed", "events").alias("avg_speed"),
        F.percentile(speed, F.lit(0.5), F.col("events")).alias("p50_speed"),
        F.percentile(speed, F.lit(0.95), F.col("events")).alias("p95_speed"),
        (F.sum("passengers") / F.sum("estimates")).alias("avg_passengers_estimated"),
    )


def city_kpi_hourly_frame(vault: dict[str, DataFrame]) -> DataFrame:
    facts = ride_totals_frame(vault).where(F.col("route_id").isNotNull())
    facts = facts.withColumn("hour_ts", hour_bucket("start_time"))
    facts = interval_join(facts, vault["s_users"], "user_id", "user_id", "start_time", ["city"])
    facts = interval_join(facts, vault["s_routes"], "route_id", "route_id", "hour_ts",
                          ["vehicle_type"])
    return facts.groupBy("hour_ts", "city", "vehicle_type").agg(
        F.sum("fact_rows").alias("rides_cnt"),
        F.count_distinct("user_id").alias("uniq_users_cnt"),
        F.count_distinct("vehicle_id").alias("active_vehicles_cnt_from_rides"),
        _money_sum("revenue").alias("revenue_sum"),
    )


RIDE_VAULT = ("s_rides", "s_payments", "l_ride_route", "l_ride_user", "l_ride_vehicle",
              "l_ride_payment", "s_routes")

MART_INPUTS: dict[str, tuple[str, ...]] = {
    "mart_route_hourly": RIDE_VAULT,
    "mart_route_speed_hourly": ("l_route_vehicle", "s_routes"),
    "mart_city_kpi_hourly": (*RIDE_VAULT, "s_users"),
}

ROUTE_HOURLY_COLUMNS = [
    "hour_ts", "route_id", "route_number", "vehicle_type", "base_fare", "rides_cnt",
    "uniq_users_cnt", "payments_cnt", "success_payments_cnt", "failed_payments_cnt",
    "revenue_sum", "avg_fare", "avg_ride_duration_sec",
]
SPEED_HOURLY_COLUMNS = [
    "hour_ts", "route_id", "route_number", "vehicle_type", "events_cnt", "active_vehicles_cnt",
    "avg_speed", "p50_speed", "p95_speed", "avg_passengers_estimated",
]
CITY_KPI_COLUMNS = [
    "hour_ts", "city", "vehicle_type", "rides_cnt", "uniq_users_cnt",
    "active_vehicles_cnt_from_rides", "revenue_sum",
]


def compute_mart(name: str, vault: dict[str, DataFrame], positions: Callable[[], DataFrame]) -> DataFrame:
    """The mart ``name`` as a plan over stored vault tables and, for the speed
    mart alone, the landed GPS rows that ``positions`` returns."""
    if name == "mart_route_hourly":
        return route_hourly_frame(vault).select(*ROUTE_HOURLY_COLUMNS)
    if name == "mart_route_speed_hourly":
        return route_speed_hourly_frame(positions(), vault).select(*SPEED_HOURLY_COLUMNS)
    if name == "mart_city_kpi_hourly":
        return city_kpi_hourly_frame(vault).select(*CITY_KPI_COLUMNS)
    raise KeyError(name)


def _mart_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        ensure_utc(spark)
        wh = Warehouse.for_source(spark, source_dir)
        vault = load_vault(spark, source_dir, MART_INPUTS[name], wh)
        return wh.replace(f"marts/{name}", compute_mart(name, vault, lambda: read_table(spark, source_dir, POSITIONS_TABLE)))

    job.__name__ = name
    return job


mart_route_hourly = _mart_job("mart_route_hourly")
mart_route_hourly.__doc__ = "Loads the ride vault tables, then writes and returns the route mart."
mart_route_speed_hourly = _mart_job("mart_route_speed_hourly")
mart_route_speed_hourly.__doc__ = "Loads the vehicle and route vault tables, then the speed mart."
mart_city_kpi_hourly = _mart_job("mart_city_kpi_hourly")
mart_city_kpi_hourly.__doc__ = "Loads the ride and user vault tables, then the city KPI mart."


def ride_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per ride and payment, with current ride and payment values."""
    ensure_utc(spark)
    vault = load_vault(spark, source_dir, RIDE_VAULT)
    return ride_facts_frame(vault)


def position_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per loadable GPS event with its vehicle's current route."""
    ensure_utc(spark)
    vault = load_vault(spark, source_dir, ("l_route_vehicle",))
    positions = read_table(spark, source_dir, POSITIONS_TABLE)
    return position_facts_frame(positions, vault)
