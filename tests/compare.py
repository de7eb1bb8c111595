"""Row-set comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "route_changes", "vehicle_changes", "user_changes", "ride_changes", "payment_changes",
    "vehicle_positions", "topic_messages",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, int):
        return float(v)
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(spark_rows, duck_rows, limit=5):
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return only_spark, only_duck


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    return a == b


def _raw(v):
    if isinstance(v, (float, decimal.Decimal)) and not isinstance(v, bool):
        return float(v)
    return _norm(v)


def keyed_diff(spark_rows, duck_rows, key_idx, limit=5):
    """Matches rows on the key columns and compares the rest with a tolerance.
    Rows must be tuples of normalised values (floats unrounded)."""
    def index(rows):
        out = {}
        for r in rows:
            out.setdefault(tuple(r[i] for i in key_idx), []).append(r)
        return out
    a, b = index(spark_rows), index(duck_rows)
    problems = []
    for k in sorted(set(a) | set(b), key=repr):
        ra, rb = sorted(a.get(k, []), key=repr), sorted(b.get(k, []), key=repr)
        if len(ra) != len(rb) or any(
            not all(_close(x, y) for x, y in zip(p, q)) for p, q in zip(ra, rb)
        ):
            problems.append((k, ra[:2], rb[:2]))
            if len(problems) >= limit:
                break
    return problems


def exact_rows_spark(df, columns):
    return [tuple(_raw(r[c]) for c in columns) for r in df.select(*columns).collect()]


def exact_rows_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_raw(r[i]) for i in idx) for r in rel.fetchall()]
