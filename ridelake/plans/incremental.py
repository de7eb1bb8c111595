"""Incremental loads and refreshes.

* Satellites are merged batch by batch: the touched keys are rebuilt from
  every change stored so far (not from the satellite, so late changes amend
  history), untouched keys are kept as stored. An empty or repeated batch
  changes nothing.
* The route mart is refreshed by hour: a late batch's rides are built anew,
  and only the hours they can change are summed up again; hours left without
  facts are removed.
* Publishing refreshes every configured mart and replaces its served table.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.model import POSITIONS_TABLE, SATELLITES, SatelliteSpec
from ridelake.operators.history import global_positions
from ridelake.operators.quantiles import exact_percentiles
from ridelake.operators.vault import satellite_rows
from ridelake.plans import marts
from ridelake.plans.vault import VaultInputs, load_vault
from ridelake.session import ensure_utc
from ridelake.sources.store import Ledger, Warehouse
from ridelake.sources.tables import changes, read_table


# Partition column holding the hash bucket of a satellite's key.
BUCKET = "key_bucket"
# Folders that the changes of a bucket may lie in before they are joined into one.
MOST_FOLDERS = 16


class SatelliteLoader:
    """A satellite kept in the warehouse with the change rows it was built from.

    Both tables are divided by a hash bucket of the business key.
    ``merge`` adds the batch's new rows to the change store (rows already
    stored are skipped), rebuilds the versions of the keys the batch touches
    from their whole stored history, and rewrites only the touched buckets of
    the satellite. Both tables change in one commit: a merge that is cut off
    at any point changes nothing, and rerunning a batch changes nothing.
    """

    def __init__(self, wh: Warehouse, spec: SatelliteSpec, name: str, buckets: int = 64):
        self.spec, self.buckets = spec, buckets
        self.ledger = Ledger(wh, f"{name}/{spec.table}")

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col(self.spec.key)), F.lit(self.buckets)).cast("int")

    def _versions(self, changes: DataFrame) -> DataFrame:
        return satellite_rows(self.spec, changes)

    def current(self, change_schema: StructType | None = None) -> DataFrame:
        """The satellite as last committed."""
        state = self.ledger.state()
        schema = StructType.fromJson(state["schema"]) if "schema" in state else self._versions(
            self.ledger.wh.spark.createDataFrame([], change_schema)).schema
        return self.ledger.read(state, "versions", schema)

    def merge(self, batch: DataFrame) -> DataFrame:
        key = self.spec.key
        batch = batch.select(key, *self.spec.attrs, "change_time", "is_deleted", "msg_offset")
        # At most ``buckets`` values: the parts this batch touches.
        touched_buckets = [str(r[0]) for r in batch.select(self._bucket()).distinct().collect()]
        if not touched_buckets:
            return self.current(batch.schema)
        state = self.ledger.state()
        tables = {t: dict(state["tables"].get(t, {})) for t in ("changes", "versions")}
        old = self.ledger.read(state, "changes", batch.schema, touched_buckets)
        # Copies of a row share their key and offset; NULL keys match none and are not loaded.
        new = batch.join(old.select(key, "msg_offset"), [key, "msg_offset"], "left_anti")
        crowded = [b for b in touched_buckets if len(tables["changes"].get(b, [])) >= MOST_FOLDERS]
        added = self.ledger.write("changes", new.unionByName(
            self.ledger.read(state, "changes", batch.schema, crowded)).withColumn(BUCKET, self._bucket()), [BUCKET])
        for b, folder in added.items():
            tables["changes"][b] = [*([] if b in crowded else tables["changes"].get(b, [])), folder]

        touched = batch.select(key).distinct()
        history = self.ledger.read({"tables": tables}, "changes", batch.schema, touched_buckets)
        rebuilt = self._versions(history.join(touched, key, "left_semi"))
        kept = self.ledger.read(state, "versions", rebuilt.schema, touched_buckets).join(touched, key, "left_anti")
        written = self.ledger.write("versions", kept.unionByName(rebuilt).withColumn(BUCKET, self._bucket()), [BUCKET])
        for b in touched_buckets:
            tables["versions"].pop(b, None)
        tables["versions"] |= {b: [folder] for b, folder in written.items()}
        self.ledger.commit({"tables": tables, "schema": json.loads(rebuilt.schema.json())})
        return self.current()


def _median_offset(df: DataFrame) -> float:
    """Exact median offset, without collecting all distinct offsets in one task."""
    return exact_percentiles(df, [], "msg_offset", {"m": 0.5}).first()["m"]


def vault_incremental_load(spark: SparkSession, source_dir: str,
                           split_offset: float | None = None) -> DataFrame:
    """User satellite loaded in two arrival batches split at ``split_offset``
    (default: the median offset), ending equal to a full load."""
    ensure_utc(spark)
    ch = changes(spark, source_dir, "users")
    split = _median_offset(ch) if split_offset is None else split_offset
    wh = Warehouse.for_source(spark, source_dir)
    loader = SatelliteLoader(wh, SATELLITES["s_users"], f"incremental/{uuid.uuid4().hex[:12]}")
    loader.merge(ch.where(F.col("msg_offset") < F.lit(split)))
    sat = loader.merge(ch.where(F.col("msg_offset") >= F.lit(split)))
    return sat.select("user_id", "name", "email", "created_at", "city", "valid_from",
                      "valid_to", "is_current")


def arrival_batches(df: DataFrame, batches: int) -> DataFrame:
    """Adds ``batch`` (1..batches): rows numbered 1..n by ``msg_offset`` and
    cut into equal runs; copies of a row go with its first number."""
    n = df.count()
    pos = global_positions(df, "msg_offset")
    return pos.withColumn(
        "batch", (F.floor(F.lit(batches) * (F.col("position") - 1) / F.lit(n)) + 1).cast("int"))


def vault_batch_replay(spark: SparkSession, source_dir: str, batches: int = 7) -> DataFrame:
    """Payment changes replayed in arrival batches into the payment
    satellite; one row per batch with the satellite's state after it."""
    ensure_utc(spark)
    wh = Warehouse.for_source(spark, source_dir)
    name = f"replay/{uuid.uuid4().hex[:12]}"
    # The numbered log is written once, so the batches do not recompute it.
    ch = wh.replace(f"{name}/arrivals",
                    arrival_batches(changes(spark, source_dir, "payments"), batches))
    loader = SatelliteLoader(wh, SATELLITES["s_payments"], name)
    reports = []
    for b in range(1, batches + 1):
        sat = loader.merge(ch.where(F.col("batch") == F.lit(b)))
        # The state after each batch is read before the next merge replaces it.
        r = sat.agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if("is_current").alias("current"),
            F.count_if(F.col("is_current") & (F.col("status") == F.lit("pending")))
            .alias("pending_current"),
        ).first()
        reports.append((b, r["versions"], r["current"], r["pending_current"]))
    return spark.createDataFrame(
        reports, "batch int, versions long, current long, pending_current long")


# ----------------------------------------------------------------------------
# Route mart refresh by hour

# Partition column holding the hour of a ride's start.
HOUR_KEY = "hour_key"


class RouteMart:
    """The route mart with the ride totals it sums up, both kept by hour.

    ``refresh`` follows changes from rides to hours: it builds the vault rows of
    the rides that a batch touches, and no others, puts their totals in place of
    those stored, and sums up again the hours in which such a ride starts or ever
    started. Other hours aren't read. Totals and mart change in one commit, so a
    refresh that is cut off changes nothing, and a repeated one nothing more.
    """

    def __init__(self, spark: SparkSession, source_dir: str, wh: Warehouse, name: str):
        self.spark, self.source_dir, self.wh, self.name = spark, source_dir, wh, name
        self.ledger = Ledger(wh, f"{name}/hours")
        self.routes = load_vault(spark, source_dir, ["s_routes"], wh, prefix=f"{name}/routes")

    @staticmethod
    def _hour(start: str) -> F.Column:
        """Rides without a start time have no hour and make up an hour of their own."""
        return F.coalesce(F.date_format(start, "yyyyMMddHH"), F.lit("none"))

    def refresh(self, rides: DataFrame, payments: DataFrame, is_new: F.Column) -> DataFrame:
        """Takes in the changes that are new. ``rides`` and ``payments`` hold all
        changes so far; returns the whole mart."""
        state = self.ledger.state()
        # A late row moves the ride it is about, and every ride that any row of a
        # late-changed payment names (old and new ride alike).
        late_payments = payments.where(is_new).select("payment_id").distinct()
        named = payments.join(late_payments, "payment_id", "left_semi").select("ride_id")
        touched = self.wh.replace(f"{self.name}/touched", rides.where(is_new).select("ride_id").unionByName(named)
                                  .where(F.col("ride_id").isNotNull()).distinct())
        rides = rides.join(touched, "ride_id", "left_semi")
        theirs = payments.join(touched, "ride_id", "left_semi").select("payment_id").distinct()
        inputs = VaultInputs(self.spark, self.source_dir, {
            "rides": rides, "payments": payments.join(theirs, "payment_id", "left_semi")})
        vault = load_vault(self.spark, self.source_dir, [t for t in marts.RIDE_VAULT if t != "s_routes"],
                           self.wh, inputs, f"{self.name}/vault")
        totals = marts.ride_totals_frame(vault).join(touched, "ride_id", "left_semi")
        hours = [r[0] for r in rides.select(self._hour("start_time")).distinct().collect()]

        tables = {t: {h: f for h, f in state["tables"].get(t, {}).items() if h not in hours} for t in ("totals", "mart")}
        kept = self.ledger.read(state, "totals", totals.schema, hours).join(touched, "ride_id", "left_anti")
        written = self.ledger.write("totals", kept.unionByName(totals).withColumn(HOUR_KEY, self._hour("start_time")), [HOUR_KEY])
        tables["totals"] |= {h: [folder] for h, folder in written.items()}
        summed = marts.route_hourly_from_totals(
            self.ledger.read({"tables": tables}, "totals", totals.schema, hours), self.routes).select(*marts.ROUTE_HOURLY_COLUMNS)
        written = self.ledger.write("mart", summed.withColumn(HOUR_KEY, self._hour("hour_ts")), [HOUR_KEY])
        tables["mart"] |= {h: [folder] for h, folder in written.items()}
        state = {"tables": tables}
        self.ledger.commit(state)
        return self.ledger.read(state, "mart", summed.schema)


def mart_incremental_refresh(spark: SparkSession, source_dir: str,
                             split_offset: float | None = None) -> DataFrame:
    """Route mart stored after a first batch of ride and payment changes,
    then refreshed with the rest; equals a full recomputation."""
    ensure_utc(spark)
    rides, payments = changes(spark, source_dir, "rides"), changes(spark, source_dir, "payments")
    split = _median_offset(rides) if split_offset is None else split_offset
    mart = RouteMart(spark, source_dir, Warehouse.for_source(spark, source_dir), f"refresh/{uuid.uuid4().hex[:12]}")
    early = F.coalesce(F.col("msg_offset") < F.lit(split), F.lit(False))
    mart.refresh(rides.where(early), payments.where(early), F.lit(True))
    return mart.refresh(rides, payments, ~early)


# ----------------------------------------------------------------------------
# Publishing and reconciliation

@dataclass(frozen=True)
class PublishedMart:
    """A mart that ``mart_publish`` serves: the column summed into ``total``
    and, for one that ``marts`` doesn't compute, Spark SQL over the vault
    tables in ``inputs``, each written {name} there."""

    total: str
    sql: str | None = None
    inputs: tuple[str, ...] = ()


PUBLISHED_MARTS: dict[str, PublishedMart] = {
    "mart_route_hourly": PublishedMart("rides_cnt"),
    "mart_route_speed_hourly": PublishedMart("events_cnt"),
    "mart_city_kpi_hourly": PublishedMart("rides_cnt"),
}


def mart_publish(spark: SparkSession, source_dir: str,
                 config: dict[str, PublishedMart] | None = None) -> DataFrame:
    """Refreshes every configured mart from the vault and replaces its served
    table; one row per mart with rows written and its control total."""
    ensure_utc(spark)
    config = config or PUBLISHED_MARTS
    wh = Warehouse.for_source(spark, source_dir)
    needed = sorted({t for name, m in config.items() for t in m.inputs or marts.MART_INPUTS[name]})
    vault = load_vault(spark, source_dir, needed, wh)
    reports = []
    for name, mart in config.items():
        rows = (spark.sql(mart.sql, **{t: vault[t] for t in mart.inputs})
                if mart.sql else marts.compute_mart(name, vault, lambda: read_table(spark, source_dir, POSITIONS_TABLE)))
        served = wh.replace(f"served/{name}", rows)
        reports.append(served.agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(mart.total), F.lit(0)).cast("bigint").alias("total"),
        ).select(F.lit(name).alias("mart_name"), "rows", "total"))
    return reduce(DataFrame.unionByName, reports)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route and city marts must agree on revenue and on fact rows."""
    ensure_utc(spark)
    vault = load_vault(spark, source_dir, marts.MART_INPUTS["mart_city_kpi_hourly"])
    route = marts.route_hourly_frame(vault)
    city = marts.city_kpi_hourly_frame(vault)
    facts = marts.ride_facts_frame(vault).where(F.col("route_id").isNotNull())
    r = route.agg(F.sum("revenue_sum").cast("decimal(38,2)").alias("revenue_route"))
    c = city.agg(F.sum("revenue_sum").cast("decimal(38,2)").alias("revenue_city"),
                 F.sum("rides_cnt").cast("bigint").alias("rides_city"))
    f = facts.agg(F.count(F.lit(1)).alias("fact_rows_route"))
    one = r.withColumn("__k", F.lit(1)).join(c.withColumn("__k", F.lit(1)), "__k").join(
        f.withColumn("__k", F.lit(1)), "__k")
    return one.select(
        "revenue_route", "revenue_city", "fact_rows_route", "rides_city",
        (F.coalesce(F.col("revenue_route") == F.col("revenue_city"), F.lit(False))
         & (F.col("fact_rows_route") == F.col("rides_city"))).alias("matches"))
