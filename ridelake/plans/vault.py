"""Vault load: six hubs, seven links and six satellites from the landed
change logs and GPS events.

``build_*`` functions are pure DataFrame plans; ``load_vault`` writes them to
the warehouse (hubs merged so that known keys are never appended again,
links and satellites rebuilt) and returns the tables as stored.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.columns import in_vault_range, open_ended, utc_instant
from ridelake.model import (
    CDC_ENTITIES,
    GPS_LOAD_SOURCE,
    HUB_KEYS,
    LINKS,
    LOAD_SOURCE,
    POSITIONS_TABLE,
    SATELLITES,
)
from ridelake.operators.history import HOT_ROWS, key_slot, latest_per_key_time, marked_changes, rows_by_slot
from ridelake.operators.vault import (hub_id, hub_rows, link_columns, link_rows, merge_hub, satellite_columns, satellite_rows,
                                      surrogate_key_lookup)
from ridelake.session import ensure_utc
from ridelake.sources.store import Warehouse
from ridelake.sources.tables import changes, conform_positions, loadable_positions, read_table

HUBS = tuple(f"h_{e}" for e in HUB_KEYS)
# Vault tables written at the same time.
PARALLEL_WRITES = 6
# Entities with a new key for each event. Their tables are the largest, and are stored in
# buckets of the key with about so many rows each.
EVENTS = ("rides", "payments", "positions")
BUCKET_ROWS = 1 << 17
VAULT_TABLES = (*HUBS, *LINKS, *SATELLITES)


class VaultInputs:
    """Conformed inputs of one source folder, as plans: each table's scan reads
    only the columns it needs. ``overrides`` are conformed changes by entity that
    take the place of the folder's; ``landed_positions`` are GPS rows that do.
    Keys that may have more than ``hot_rows`` rows are spread over tasks by time."""

    def __init__(self, spark: SparkSession, source_dir: str,
                 overrides: dict[str, DataFrame] | None = None,
                 landed_positions: DataFrame | None = None, hot_rows: int = HOT_ROWS):
        self.hot_rows = hot_rows
        self._landed_positions = landed_positions
        self.spark = spark
        self.source_dir = source_dir
        self._changes: dict[str, DataFrame] = dict(overrides or {})
        self._shared: dict[str, tuple[DataFrame, DataFrame | None]] = {}
        self._slots: dict[str, dict[int, int]] = {}

    def changes(self, entity: str) -> DataFrame:
        if entity not in self._changes:
            self._changes[entity] = changes(self.spark, self.source_dir, entity)
        return self._changes[entity]

    def _rows(self, entity: str) -> tuple[DataFrame, str, str]:
        """Changes of an entity (or loadable GPS rows), their key and their time."""
        if entity == "positions":
            return self.positions(), HUB_KEYS[entity], "event_time"
        return self.changes(entity), HUB_KEYS[entity], "change_time"

    def _rows_by_slot(self, entity: str) -> dict[int, int]:
        if entity not in self._slots:
            key = HUB_KEYS[entity]
            keys = self.landed_positions().select(F.col("event_id").alias(key)) if entity == "positions" else self.changes(entity)
            self._slots[entity] = rows_by_slot(keys, key)
        return self._slots[entity]

    def buckets(self, entity: str) -> int | None:
        """In how many buckets of the key an entity's tables are stored; None if they aren't,
        as for keys that may have very many rows."""
        if entity not in EVENTS or any(n > self.hot_rows for n in self._rows_by_slot(entity).values()):
            return None
        return 1 + sum(self._rows_by_slot(entity).values()) // BUCKET_ROWS

    def first_seen(self, entity: str) -> tuple[DataFrame, str, str]:
        """Rows with an entity's keys and their earliest times, the key and the time."""
        rows, key, ts = self._rows(entity)
        marked, hot = self._shared.get(entity, (None, None))
        return (rows if marked is None or hot is not None else marked), key, ts

    def histories(self, entity: str, tables: Iterable[str], buckets: int | None = None) -> tuple[DataFrame, DataFrame | None]:
        """One row per key and change time, the greatest offset winning, for ``tables`` of an
        entity: rows marked by ``marked_changes``, and unmarked ones of keys with very many
        rows, if there are such keys."""
        if entity in self._shared:
            return self._shared[entity]
        rows, key, ts = self._rows(entity)
        others = {n: LINKS[n].other_key for n in tables if n in LINKS}
        attrs = [a for n in tables if n in SATELLITES for a in SATELLITES[n].attrs]
        full = [slot for slot, n in self._rows_by_slot(entity).items() if n > self.hot_rows]
        rows = rows.select(*dict.fromkeys([key, ts, *attrs, *others.values(), "is_deleted", "msg_offset"]))
        if not full:
            return marked_changes(rows, key, ts, attrs, others, buckets=buckets), None
        hot = key_slot(key).isin(full)
        return marked_changes(rows.where(~hot), key, ts, attrs, others), latest_per_key_time(rows.where(hot), [key], ts)

    def share(self, entity: str, wh: Warehouse, name: str, tables: Iterable[str], buckets: int | None = None) -> None:
        """Writes the histories of an entity once, for all of its ``tables``."""
        marked, hot = self.histories(entity, tables, buckets)
        self._shared[entity] = (wh.replace(f"{name}/marked", marked, buckets=buckets and (buckets, HUB_KEYS[entity])),
                                hot and wh.replace(f"{name}/hot", hot))

    def release(self, wh: Warehouse, names: Iterable[str]) -> None:
        """Removes what ``share`` wrote."""
        self._shared.clear()
        for name in names:
            wh.discard(f"{name}/marked")
            wh.discard(f"{name}/hot")

    def landed_positions(self) -> DataFrame:
        """GPS rows as they landed."""
        if self._landed_positions is not None:
            return self._landed_positions
        return read_table(self.spark, self.source_dir, POSITIONS_TABLE)

    def positions(self) -> DataFrame:
        """Loadable GPS rows keyed by ``position_event_id``, timed by event time."""
        return (loadable_positions(self.landed_positions())
                .withColumnRenamed("event_id", "position_event_id")
                .withColumn("is_deleted", F.lit(False)))

    def vehicle_reports(self) -> DataFrame:
        """Vehicles and times of GPS rows with a valid time, with or without an event id."""
        return conform_positions(self.landed_positions()).where(in_vault_range("event_time")).select("vehicle_id", "event_time")


def build_hub(inputs: VaultInputs, entity: str, buckets: int | None = None) -> DataFrame:
    """Hub rows, in ``buckets`` partitions of the key if given."""
    ch = inputs.changes
    if entity == "users":
        src = [(ch("users"), "user_id", "change_time"), (ch("rides"), "user_id", "change_time"),
               (ch("payments"), "user_id", "change_time")]
    elif entity == "routes":
        src = [(ch("routes"), "route_id", "change_time"), (ch("vehicles"), "route_id", "change_time"),
               (ch("rides"), "route_id", "change_time")]
    elif entity == "vehicles":
        src = [(ch("vehicles"), "vehicle_id", "change_time"),
               (ch("rides"), "vehicle_id", "change_time"),
               (inputs.vehicle_reports(), "vehicle_id", "event_time")]
    elif entity == "rides":
        src = [inputs.first_seen("rides"), (ch("payments"), "ride_id", "change_time")]
    elif entity in ("payments", "positions"):
        src = [inputs.first_seen(entity)]
    else:
        raise KeyError(entity)
    source = GPS_LOAD_SOURCE if entity == "positions" else LOAD_SOURCE
    return hub_rows(entity, HUB_KEYS[entity], src, source, buckets)


def hubs_of(table: str) -> tuple[str, ...]:
    """The hubs whose ids a link or satellite holds."""
    if table in LINKS:
        return LINKS[table].driving_hub, LINKS[table].other_hub
    return (SATELLITES[table].entity,)


def with_hub_ids(rows: DataFrame, table: str, hubs: dict[str, DataFrame]) -> DataFrame:
    """Rows of a link or satellite with the ids that the hubs hold for their keys. The
    row's own key comes last, so that its buckets, if any, are those of the result."""
    if table in LINKS:
        spec = LINKS[table]
        ends = [(spec.other_hub, spec.other_key), (spec.driving_hub, spec.driving_key)]
    else:
        ends = [(SATELLITES[table].entity, SATELLITES[table].key)]
    for entity, key in ends:
        hub = hubs[entity].withColumnRenamed(HUB_KEYS[entity], key)
        rows = surrogate_key_lookup(rows, hub, key, entity, hub_id(entity))
    return rows


def build_table(inputs: VaultInputs, name: str, hubs: dict[str, DataFrame] | None = None,
                buckets: int | None = None) -> DataFrame:
    """A vault table; a link or satellite takes its ids from ``hubs``, if given."""
    if name.startswith("h_"):
        return build_hub(inputs, name[2:], buckets)
    entity = LINKS[name].source if name in LINKS else SATELLITES[name].entity
    ts = "event_time" if entity == "positions" else "change_time"
    marked, hot = inputs.histories(entity, [name])
    if name in LINKS:
        spec = LINKS[name]
        rows = marked.where(name).select(spec.driving_key, spec.other_key, ts)
        if hot:
            rows = rows.unionByName(link_rows(spec, hot, ts, deduped=True).withColumnRenamed("load_date", ts).select(*rows.columns))
        return link_columns(spec, with_hub_ids(rows, name, hubs) if hubs else rows, ts)
    spec = SATELLITES[name]
    rows = marked.where(F.col("opens") & ~F.col("is_deleted")).select(
        spec.key, *spec.attrs, F.col(ts).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
    if hot:
        rows = rows.unionByName(satellite_rows(spec, hot, ts, deduped=True).select(*rows.columns))
    rows = satellite_columns(spec, with_hub_ids(rows, name, hubs) if hubs else rows)
    if name == "s_positions":
        return rows.select("id", "position_event_id", "latitude", "longitude", "speed", "passengers_estimated",
                           F.col("valid_from").alias("created_at"), "valid_from", "valid_to", "is_current")
    return rows


def key_report(vault: dict[str, DataFrame], earlier: dict[str, DataFrame] | None = None) -> DataFrame:
    """Each hub key with its id, the satellite versions under that id, and the link
    rows that hold the id at either end. Takes all 19 vault tables. With ``earlier``
    hubs by entity also the id that these hold, as ``stored_id``."""
    reports = []
    for entity, key in HUB_KEYS.items():
        satellite = next(s for s in SATELLITES.values() if s.entity == entity)
        uses = {satellite.table: (key, "id")}
        for name, spec in LINKS.items():
            if entity in hubs_of(name):
                uses[name] = spec.driving_key if entity == spec.driving_hub else spec.other_key, hub_id(entity)
        report = vault[f"h_{entity}"].select(key, "id", "load_date")
        if earlier:
            report = report.join(earlier[entity].select(key, F.col("id").alias("stored_id")), key, "left")
        # Joined and grouped by the key, by which the largest tables are stored.
        for name, (end, used) in uses.items():
            counted = vault[name].groupBy(F.col(end).alias(key), F.col(used).alias("__id")).agg(F.count(F.lit(1)).alias("__n"))
            report = report.join(counted, key, "left").groupBy(*report.columns).agg(
                F.coalesce(F.sum(F.when(F.col("__id") == F.col("id"), F.col("__n"))), F.lit(0)).alias(name))
        links = [F.col(n) for n in uses if n in LINKS]
        reports.append(report.select(
            F.lit(entity).alias("entity"), F.col(key).cast("string").alias("key_value"), "id", *(["stored_id"] if earlier else []),
            "load_date", F.col(satellite.table).alias("versions"), reduce(lambda a, b: a + b, links).alias("link_rows")))
    return reduce(DataFrame.unionByName, reports)


def load_vault(
    spark: SparkSession,
    source_dir: str,
    tables: Iterable[str] = VAULT_TABLES,
    warehouse: Warehouse | None = None,
    inputs: VaultInputs | None = None,
    prefix: str = "vault",
    stored_ids: bool = False,
) -> dict[str, DataFrame]:
    """Loads the named vault tables into the warehouse; returns them as stored.

    Hubs keep the keys they already hold and add only new ones; links and
    satellites are rebuilt from the whole change log, so a rerun over the
    same input leaves every table unchanged.

    ``stored_ids``: the hubs may hold ids from an earlier system. Link ends and
    satellites then take their ids from the hubs, which have to be among the tables.
    """
    ensure_utc(spark)
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    inputs = inputs or VaultInputs(spark, source_dir)
    names = list(tables)
    entity = {n: LINKS[n].source if n in LINKS else SATELLITES[n].entity
              for n in names if not n.startswith("h_")}
    shared = {e: f"{prefix}/changes/{e}" for e, n in Counter(entity.values()).items() if n > 1}

    # Tables that hold the same keys are stored alike, so that these meet without a shuffle.
    buckets = {e: inputs.buckets(e) for e in shared if f"h_{e}" in names}

    def store(name: str) -> DataFrame:
        held = {h: hubs[f"h_{h}"].result() for h in hubs_of(name)} if stored_ids and name in entity else None
        of, target = entity.get(name, name[2:]), f"{prefix}/{name}"
        n = buckets.get(of)
        # Hubs of one source take its keys from where they are stored.
        df = build_table(inputs, name, held, n if name == "h_rides" else None)
        if name.startswith("h_"):
            existing = wh.read(target) if wh.exists(target) else None
            df = merge_hub(existing, df, HUB_KEYS[name[2:]])
        return wh.replace(target, df, buckets=n and (n, HUB_KEYS[of]))

    # The tables are independent Spark jobs; submitting them from several
    # threads lets the scheduler run them side by side.
    try:
        with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
            list(pool.map(lambda e: inputs.share(e, wh, shared[e], [n for n in entity if entity[n] == e], buckets.get(e)), shared))
            hubs = {n: pool.submit(store, n) for n in names if n not in entity}
            if stored_ids:
                wait(hubs.values())
            others = {n: pool.submit(store, n) for n in entity}
            stored = {n: (hubs | others)[n].result() for n in names}
    finally:
        inputs.release(wh, shared.values())
    return stored


def _one_table(spark: SparkSession, source_dir: str, name: str, columns: list[str]) -> DataFrame:
    return load_vault(spark, source_dir, [name])[name].select(*columns)


# Jobs: each loads its table into the warehouse and returns it as stored.

def hub_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users seen in user, ride and payment changes."""
    return _one_table(spark, source_dir, "h_users", ["id", "user_id", "load_date", "load_source"])


def hub_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes seen in route, vehicle and ride changes."""
    return _one_table(spark, source_dir, "h_routes", ["id", "route_id", "load_date", "load_source"])


def hub_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles seen in vehicle and ride changes and in loadable GPS events."""
    return _one_table(spark, source_dir, "h_vehicles",
                      ["id", "vehicle_id", "load_date", "load_source"])


def hub_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides seen in ride changes and named by payments."""
    return _one_table(spark, source_dir, "h_rides", ["id", "ride_id", "load_date", "load_source"])


def hub_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _one_table(spark, source_dir, "h_payments",
                      ["id", "payment_id", "load_date", "load_source"])


def hub_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """GPS event ids of loadable events, first seen at their earliest event time."""
    return _one_table(spark, source_dir, "h_positions",
                      ["id", "position_event_id", "load_date", "load_source"])


def _link_job(name: str):
    spec = LINKS[name]

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _one_table(spark, source_dir, name,
                          ["id", spec.driving_key, spec.other_key, "load_date"])

    job.__name__ = name
    job.__doc__ = (f"Link {name}: rows driven by {spec.driving_key}, one per change of "
                   f"{spec.other_key}.")
    return job


link_route_vehicle = _link_job("l_route_vehicle")
link_user_payment = _link_job("l_user_payment")
link_ride_route = _link_job("l_ride_route")
link_ride_payment = _link_job("l_ride_payment")
link_ride_vehicle = _link_job("l_ride_vehicle")
link_ride_user = _link_job("l_ride_user")
link_position_vehicle = _link_job("l_position_vehicle")


def _sat_job(name: str):
    spec = SATELLITES[name]
    extra = ["created_at"] if name == "s_positions" else []

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        cols = ["id", spec.key, *spec.attrs, *extra, "valid_from", "valid_to", "is_current"]
        return _one_table(spark, source_dir, name, cols)

    job.__name__ = name
    job.__doc__ = f"Satellite {name}: type-2 versions of {', '.join(spec.attrs)}."
    return job


sat_users = _sat_job("s_users")
sat_routes = _sat_job("s_routes")
sat_vehicles = _sat_job("s_vehicles")
sat_rides = _sat_job("s_rides")
sat_payments = _sat_job("s_payments")
sat_positions = _sat_job("s_positions")


def vault_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads all 19 vault tables and reports the row count of each."""
    stored = load_vault(spark, source_dir)
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in stored.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def snapshots(vault: dict[str, DataFrame], instants: list[dt.datetime]) -> dict[str, DataFrame]:
    """For each satellite the versions valid at each of ``instants``, with
    ``snapshot_ts``. One pass: a version finds its own instants, so there is no join."""
    # As many as were asked for.
    grid = F.array(*[F.lit(t).cast("timestamp") for t in sorted(set(instants))])
    end = open_ended("valid_to")
    valid = F.filter(grid, lambda t: (F.col("valid_from") <= t) & (end.isNull() | (t < end)))
    return {s.entity: vault[s.table].select("*", F.explode(valid).alias("snapshot_ts")) for s in SATELLITES.values()}


MIDNIGHTS = tuple(f"2025-03-{day:02}" for day in range(4, 11))


def vault_snapshots(spark: SparkSession, source_dir: str, instants: Sequence[dt.datetime | str] = MIDNIGHTS) -> DataFrame:
    """The keys of all satellites at each of ``instants`` (UTC), so that states can be
    compared without interval logic. One stored table per entity also holds the attributes."""
    wh = Warehouse.for_source(spark, source_dir)
    vault = load_vault(spark, source_dir, tuple(SATELLITES), wh)
    made = snapshots(vault, [utc_instant(t) for t in instants])
    # The instants of a version stay side by side: so its repeated values take hardly any room.
    stored = {e: wh.replace(f"snapshots/{e}", df) for e, df in made.items()}
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(e).alias("entity"), F.col(HUB_KEYS[e]).cast("string").alias("key_value"), "snapshot_ts", "id", "valid_from")
        for e, df in stored.items()])
