"""Decoding of the message log: change topics, the GPS topic and raw
change envelopes.

A message value is parsed once into a VARIANT (``try_parse_json``); field
types are checked with ``schema_of_variant`` and values read with
``try_variant_get``. Everything is a built-in expression, so decoding runs
inside whole-stage code generation with no Python in the hot path.

A change record is the ``payload`` member when the object has one (the
wrapped form), else the object itself (the bare form); both give the same
row. Decoding is strict: integers need JSON integers, text needs JSON
strings, decimals a decimal string or a number. Messages that fail land in
a rejects table with the first failing check as the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.columns import micros_to_ts, millis_to_ts, parse_rfc3339

# Field kinds of each change topic's record, in source column order.
CHANGE_FIELDS: dict[str, dict[str, str]] = {
    "users": {"user_id": "int", "name": "str", "email": "str", "created_at": "int",
              "city": "str"},
    "routes": {"route_id": "int", "route_number": "str", "vehicle_type": "str",
               "base_fare": "dec"},
    "vehicles": {"vehicle_id": "int", "route_id": "int", "licence_plate": "str",
                 "capacity": "int"},
    "rides": {"ride_id": "str", "user_id": "int", "route_id": "int", "vehicle_id": "int",
              "start_time": "int", "end_time": "int", "fare_amount": "dec"},
    "payments": {"payment_id": "str", "ride_id": "str", "user_id": "int", "amount": "dec",
                 "payment_method": "str", "status": "str", "created_at": "int"},
}
CHANGE_META = {"__op": "str", "__table": "str", "__ts_ms": "int"}
CHANGE_KEYS = {"users": "user_id", "routes": "route_id", "vehicles": "vehicle_id",
               "rides": "ride_id", "payments": "payment_id"}
# Epoch-microsecond fields of each change topic.
MICROS_FIELDS = {"users": ("created_at",), "rides": ("start_time", "end_time"),
                 "payments": ("created_at",)}

GPS_TOPIC = "vehicle_positions"
GPS_FIELDS = {"event_id": "str", "vehicle_id": "int", "route_number": "str",
              "event_type": "str", "coordinates": "coords", "speed_kmh": "num",
              "passengers_estimated": "int"}

SPARK_TYPES = {"int": "bigint", "str": "string", "dec": "decimal(10,2)", "num": "double"}
# Narrower landed types than the JSON kind suggests.
LANDED_TYPES = {"capacity": "int", "passengers_estimated": "int"}


def change_topic(entity: str) -> str:
    return f"pg.public.{entity}"


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _json_type(v: Column, name: str) -> Column:
    """JSON type name of a field; NULL when absent, 'VOID' when JSON null."""
    return F.schema_of_variant(_field(v, name))


def _is_null(v: Column, name: str) -> Column:
    t = _json_type(v, name)
    return t.isNull() | (t == F.lit("VOID"))


def _type_ok(v: Column, name: str, kind: str) -> Column:
    t = _json_type(v, name)
    empty = t.isNull() | (t == F.lit("VOID"))
    if kind == "int":
        ok = t == F.lit("BIGINT")
    elif kind == "str":
        ok = t == F.lit("STRING")
    elif kind == "dec":
        ok = (t.startswith("DECIMAL") | t.isin("BIGINT", "DOUBLE")) | (
            (t == F.lit("STRING"))
            & F.try_variant_get(v, f"$.{name}", "decimal(38,10)").isNotNull()
        )
    elif kind == "num":
        ok = t.startswith("DECIMAL") | t.isin("BIGINT", "DOUBLE", "FLOAT")
    elif kind == "coords":
        lat, lon = _json_type(v, f"{name}.latitude"), _json_type(v, f"{name}.longitude")
        num = ("BIGINT", "DOUBLE", "FLOAT", "VOID")
        ok = t.startswith("OBJECT") & (
            (lat.isNull() | lat.isin(*num) | lat.startswith("DECIMAL"))
            & (lon.isNull() | lon.isin(*num) | lon.startswith("DECIMAL"))
        )
    else:
        raise ValueError(kind)
    return empty | ok


def _all_ok(v: Column, fields: dict[str, str]) -> Column:
    cond = F.lit(True)
    for name, kind in fields.items():
        cond = cond & _type_ok(v, name, kind)
    return cond


def parsed(messages: DataFrame) -> DataFrame:
    """Adds ``__v``: the value parsed as JSON (NULL when not valid JSON)."""
    return messages.withColumn("__v", F.try_parse_json(F.col("value").cast("string")))


def _record(v: Column) -> Column:
    payload = _field(v, "payload")
    return F.when(payload.isNotNull(), payload).otherwise(v)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def change_reason(entity: str) -> Column:
    """First failing check of a change message (NULL when it decodes)."""
    v = F.col("__v")
    rec = _record(v)
    fields = {**CHANGE_FIELDS[entity], **CHANGE_META}
    return (
        F.when(~_is_object(v) | ~(_is_object(rec) | F.is_variant_null(rec)), F.lit("invalid_json"))
        .when(_is_null(rec, CHANGE_KEYS[entity]), F.lit("missing_key"))
        .when(~_all_ok(rec, fields), F.lit("wrong_type"))
    )


def gps_reason() -> Column:
    v = F.col("__v")
    return (
        F.when(~_is_object(v), F.lit("invalid_json"))
        .when(_is_null(v, "event_id") | _is_null(v, "vehicle_id"), F.lit("missing_key"))
        .when(~_all_ok(v, GPS_FIELDS), F.lit("wrong_type"))
    )


def _get(v: Column, name: str, kind: str) -> Column:
    spark_type = LANDED_TYPES.get(name, SPARK_TYPES[kind])
    return F.try_variant_get(v, f"$.{name}", spark_type)


def landed_change_columns(entity: str) -> list[Column]:
    """Typed record columns in the landed layout (times still epoch longs)."""
    rec = _record(F.col("__v"))
    fields = {**CHANGE_FIELDS[entity], **CHANGE_META}
    return [_get(rec, name, kind).alias(name) for name, kind in fields.items()]


def decode_changes(messages: DataFrame, entity: str) -> DataFrame:
    """Change messages of one entity that decode, in the landed layout plus
    ``partition``, ``offset`` and ``msg_offset``. Tombstones and rejects
    give no row; redeliveries give one row each."""
    m = parsed(messages.where(
        (F.col("topic") == F.lit(change_topic(entity))) & F.col("value").isNotNull()
    ))
    return m.where(change_reason(entity).isNull()).select(
        "partition", "offset", *landed_change_columns(entity),
        F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_timestamp"),
    )


def typed_changes(landed: DataFrame, entity: str) -> DataFrame:
    """Decoded change rows with times converted: epoch µs fields to
    timestamps, ``__ts_ms`` to ``change_time``, ``__op`` to ``op``."""
    cols = []
    for name in CHANGE_FIELDS[entity]:
        cols.append(micros_to_ts(name).alias(name) if name in MICROS_FIELDS.get(entity, ())
                    else F.col(name))
    return landed.select(
        "partition", "offset", *cols,
        F.col("__op").alias("op"), millis_to_ts("__ts_ms").alias("change_time"),
    )


def landed_gps_columns() -> list[Column]:
    """Typed columns of a GPS event in the landed layout."""
    v = F.col("__v")
    coords = F.when(
        F.schema_of_variant(_field(v, "coordinates")).startswith("OBJECT"),
        F.struct(
            F.try_variant_get(v, "$.coordinates.latitude", "double").alias("latitude"),
            F.try_variant_get(v, "$.coordinates.longitude", "double").alias("longitude"),
        ),
    )
    return [coords.alias(name) if kind == "coords" else _get(v, name, kind).alias(name)
            for name, kind in GPS_FIELDS.items()]


def decode_gps(messages: DataFrame) -> DataFrame:
    """GPS messages that decode, in the landed layout of ``vehicle_positions``
    plus ``partition`` and ``offset``."""
    m = parsed(messages.where(
        (F.col("topic") == F.lit(GPS_TOPIC)) & F.col("value").isNotNull()
    ))
    return m.where(gps_reason().isNull()).select(
        "partition", "offset", *landed_gps_columns(),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_timestamp"),
    )


def flat_gps(landed: DataFrame) -> DataFrame:
    """Decoded GPS rows flattened, with the event time parsed."""
    return landed.select(
        "partition", "offset", "event_id", "vehicle_id", "route_number",
        parse_rfc3339("event_type").alias("event_time"),
        F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"),
        "speed_kmh", "passengers_estimated",
    )


def rejects(messages: DataFrame) -> DataFrame:
    """Messages of the change and GPS topics that fail decoding, with the
    first failing check; tombstones are dropped, not rejected.

    One small plan per topic, combined with a union, keeps each generated
    code unit small.
    """
    parts = [(change_topic(e), change_reason(e)) for e in CHANGE_FIELDS]
    parts.append((GPS_TOPIC, gps_reason()))
    out = []
    for topic, reason in parts:
        m = parsed(messages.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull()))
        out.append(
            m.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
                "topic", "partition", "offset", "reason",
                F.col("value").cast("string").alias("raw_value"),
            )
        )
    return reduce(DataFrame.unionByName, out)


# Raw change envelopes: {"before", "after", "source": {"table"}, "op", "ts_ms"}.
ENVELOPE_KEYS = {"cdc.raw.rides": "ride_id", "cdc.raw.users": "user_id"}


def unwrap_envelopes(messages: DataFrame) -> DataFrame:
    """Flattens change envelopes to the new row image with op, table and
    time. Tombstones and unparseable values give no row; the image is
    ``before`` for deletes, else ``after``."""
    m = parsed(messages.where(
        F.col("topic").isin(*ENVELOPE_KEYS) & F.col("value").isNotNull()
    )).where(_is_object(F.col("__v")))
    v = F.col("__v")
    op = F.try_variant_get(v, "$.op", "string")
    image = F.when(op == F.lit("d"), _field(v, "before")).otherwise(_field(v, "after"))
    has_image = _is_object(image)
    key = F.lit(None).cast("string")
    for topic, field in ENVELOPE_KEYS.items():
        key = F.when(F.col("topic") == F.lit(topic),
                     F.try_variant_get(image, f"$.{field}", "string")).otherwise(key)
    return m.select(
        "topic", "partition", "offset",
        F.try_variant_get(v, "$.source.table", "string").alias("source_table"),
        op.alias("op"),
        millis_to_ts(F.try_variant_get(v, "$.ts_ms", "bigint")).alias("change_time"),
        F.when(has_image, key).alias("row_key"),
        F.when(has_image, F.to_json(image)).alias("row_json"),
    )
