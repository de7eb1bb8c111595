"""Readers of the landed tables, and their conformed forms.

Landed change tables keep source names and epoch longs. The conformed form
renames drifting columns, converts times and adds ``change_time``, ``op`` and
``is_deleted``; every later layer reads it. Reads name only the columns they
need, so Parquet prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.columns import (
    coordinate,
    in_vault_range,
    micros_to_ts,
    millis_to_ts,
    money,
    parse_rfc3339,
)
from ridelake.model import CDC_ENTITIES, POSITIONS_TABLE, Entity


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def conform_changes(landed: DataFrame, entity: Entity) -> DataFrame:
    """Landed change rows to conformed change rows (one per landed row)."""
    cols = [F.col(entity.key)]
    for c in entity.columns:
        out = entity.renames.get(c, c)
        expr = micros_to_ts(c) if c in entity.micros else F.col(c)
        cols.append(expr.alias(out))
    return landed.select(
        *cols,
        F.col("__op").alias("op"),
        millis_to_ts("__ts_ms").alias("change_time"),
        (F.col("__op") == F.lit("d")).alias("is_deleted"),
        F.col("msg_offset"),
    )


def changes(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """Conformed change rows of one CDC entity, repeats included."""
    e = CDC_ENTITIES[entity]
    return conform_changes(read_table(spark, source_dir, e.table), e)


def positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """GPS rows as landed, with ``event_time`` parsed (NULL when unparseable)."""
    df = read_table(spark, source_dir, POSITIONS_TABLE)
    return df.withColumn("event_time", parse_rfc3339("event_type"))


def conform_positions(landed: DataFrame) -> DataFrame:
    """GPS rows in the stored layout: flat decimal coordinates, two-decimal
    speed and the parsed event time. One row per landed row."""
    return landed.select(
        "event_id",
        "vehicle_id",
        "route_number",
        coordinate(F.col("coordinates.latitude")).alias("latitude"),
        coordinate(F.col("coordinates.longitude")).alias("longitude"),
        money("speed_kmh").alias("speed"),
        "passengers_estimated",
        parse_rfc3339("event_type").alias("event_time"),
        "msg_offset",
    )


def loadable_positions(landed: DataFrame) -> DataFrame:
    """Conformed GPS rows the vault accepts: an event id and an event time
    inside the stored range."""
    p = conform_positions(landed)
    return p.where(F.col("event_id").isNotNull() & in_vault_range("event_time"))
