"""Data Vault builders: hubs, links and type-2 satellites.

Ids are deterministic hashes of the business key (``surrogate_id``), so a
hub, its satellite and every link end agree without a lookup join, in any
run and any split of the input into batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.columns import surrogate_id
from ridelake.model import LinkSpec, SatelliteSpec
from ridelake.operators.history import change_points, latest_per_key_time, scd2_versions


def hub_id(entity: str) -> str:
    """Column with the id that a hub holds for a key of ``entity``."""
    return f"hub_{entity}_id"


def _id_of(rows: DataFrame, entity: str, key: str) -> Column:
    return F.col(hub_id(entity)) if hub_id(entity) in rows.columns else surrogate_id(entity, key)


def hub_rows(
    entity: str, key: str, sources: Sequence[tuple[DataFrame, str, str]], load_source: str,
    buckets: int | None = None,
) -> DataFrame:
    """Hub rows from every ``(frame, key column, time column)`` that carries
    the key: one row per non-NULL key with its earliest time.

    The union is aggregated with partial aggregation, so a key repeated in
    many rows is reduced map-side before the shuffle. With ``buckets`` rows are
    shuffled first, into so many partitions: for keys that hardly repeat.
    """
    parts = [
        df.select(F.col(k).cast(_key_type(df, k)).alias(key), F.col(t).alias("load_date"))
        for df, k, t in sources
    ]
    keys = reduce(DataFrame.unionByName, parts).where(F.col(key).isNotNull())
    if buckets:
        keys = keys.repartition(buckets, key)
    hub = keys.groupBy(key).agg(F.min("load_date").alias("load_date"))
    return hub.select(
        surrogate_id(entity, key).alias("id"), key, "load_date",
        F.lit(load_source).alias("load_source"),
    )


def _key_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def surrogate_key_lookup(df: DataFrame, hub: DataFrame, key: str, entity: str,
                         id_col: str = "id") -> DataFrame:
    """Adds ``id_col``: the id a hub already holds for the row's key, else the
    deterministic hash id. Needed only for hubs that hold ids minted
    elsewhere; on hubs built here the two always agree."""
    known = hub.select(F.col(key), F.col("id").alias("__known"))
    return df.join(known, key, "left").withColumn(
        id_col, F.coalesce(F.col("__known"), surrogate_id(entity, key))).drop("__known")


def merge_hub(existing: DataFrame | None, candidates: DataFrame, key: str) -> DataFrame:
    """Existing hub plus the candidate keys it does not hold yet. A key in the
    hub keeps its id; its load date becomes that of an older change that
    arrives later."""
    if existing is None:
        return candidates
    held = existing.select(key, F.struct(*[c for c in existing.columns if c != key]).alias("__held"))
    both = held.join(candidates, key, "full")
    kept = {c: F.when(F.col("__held").isNotNull(), F.col(f"__held.{c}")).otherwise(F.col(c))
            for c in existing.columns if c != key}
    kept["load_date"] = F.least("__held.load_date", "load_date")
    return both.select(*[kept[c].alias(c) if c in kept else c for c in existing.columns])


def link_rows(spec: LinkSpec, changes: DataFrame, ts: str = "change_time",
              deduped: bool = False) -> DataFrame:
    """Link rows driven by ``spec.driving_key``.

    Input: change rows with the driving key, the other end, ``ts``,
    ``is_deleted`` and ``msg_offset``. Per key and time the greatest offset
    wins; delete rows write nothing; a row is written for the first change
    and for every change of the other end (NULL-safe).
    """
    dk, other = spec.driving_key, spec.other_key
    cols = [dk, other, ts, "is_deleted", "msg_offset"]
    dedup = changes.select(*cols) if deduped else latest_per_key_time(changes.select(*cols), [dk], ts)
    live = dedup.where(~F.col("is_deleted")).select(dk, other, ts)
    return link_columns(spec, change_points(live, [dk], ts, [other], with_valid_to=False), ts)


def link_columns(spec: LinkSpec, points: DataFrame, ts: str) -> DataFrame:
    """Changes of the other end as link rows."""
    dk, other = spec.driving_key, spec.other_key
    return points.select(
        surrogate_id(spec.table, dk).alias("id"),
        dk,
        other,
        F.col(ts).alias("load_date"),
        _id_of(points, spec.driving_hub, dk).alias(hub_id(spec.driving_hub)),
        _id_of(points, spec.other_hub, other).alias(hub_id(spec.other_hub)),
    )


def latest_links(link: DataFrame, driving_key: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Newest row per driving key (unique per key and ``load_date``), with
    ``cols`` (default: every other column). Naming the needed columns lets
    the scan read only those."""
    rest = list(cols) if cols is not None else [
        c for c in link.columns if c not in (driving_key, "load_date")]
    packed = F.max(F.struct("load_date", *rest)).alias("__l")
    return link.groupBy(driving_key).agg(packed).select(
        driving_key, "__l.load_date", *[F.col(f"__l.{c}").alias(c) for c in rest]
    )


def satellite_rows(spec: SatelliteSpec, changes: DataFrame, ts: str = "change_time",
                   deduped: bool = False) -> DataFrame:
    """Type-2 satellite rows from change rows holding the key, the attributes,
    ``ts``, ``is_deleted`` and ``msg_offset``. ``deduped``: the rows already
    hold one row per key and ``ts``."""
    key, attrs = spec.key, list(spec.attrs)
    rows = changes.select(key, *attrs, ts, "is_deleted", "msg_offset")
    dedup = (rows if deduped else latest_per_key_time(rows, [key], ts)).drop("msg_offset")
    return satellite_columns(spec, scd2_versions(dedup, [key], ts, attrs, "is_deleted"))


def satellite_columns(spec: SatelliteSpec, versions: DataFrame) -> DataFrame:
    """Versions as satellite rows."""
    return versions.select(
        _id_of(versions, spec.entity, spec.key).alias("id"), spec.key, *spec.attrs,
        "valid_from", "valid_to", "is_current",
    )
