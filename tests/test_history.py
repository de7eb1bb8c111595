"""Sequencing operators against brute-force Python on small made-up rows.

Buckets are set to a few milliseconds so that one key's history spans many
buckets and the stitching between buckets is exercised.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from ridelake.model import LINKS, SATELLITES
from ridelake.operators.history import (
    carry_forward_max,
    change_points,
    global_positions,
    latest_per_key_time,
    scd2_versions,
    with_bucket,
    with_neighbours,
)

T0 = dt.datetime(2025, 3, 3)


def ts(ms):
    return T0 + dt.timedelta(milliseconds=ms)


def random_history(seed, keys=4, rows=60):
    rnd = random.Random(seed)
    out = []
    for i in range(rows):
        k = rnd.randrange(keys)
        # Some keys get very long histories; attribute values repeat often.
        t = rnd.randrange(0, 50)
        a = rnd.choice([None, "x", "y"])
        d = rnd.random() < 0.15
        out.append((k, ts(t), a, d, i))
    return out


def brute_versions(rows):
    """Per key: per time the greatest offset; drop repeats; delete closes."""
    best = {}
    for k, t, a, d, o in rows:
        if (k, t) not in best or best[(k, t)][2] < o:
            best[(k, t)] = (a, d, o)
    out = []
    for k in sorted({k for k, _ in best}):
        seq = sorted((t, v) for (kk, t), v in best.items() if kk == k)
        kept, prev = [], None
        for t, (a, d, _) in seq:
            if prev is None or (a, d) != prev:
                kept.append((t, a, d))
            prev = (a, d)
        for i, (t, a, d) in enumerate(kept):
            nxt = kept[i + 1][0] if i + 1 < len(kept) else None
            if not d:
                out.append((k, t, a, nxt, nxt is None))
    return sorted(out, key=repr)


def test_scd2_matches_brute_force(spark):
    for seed in range(5):
        rows = random_history(seed)
        df = spark.createDataFrame(rows, "k long, t timestamp, a string, d boolean, o long")
        dedup = latest_per_key_time(df, ["k"], "t", "o").drop("o")
        got = scd2_versions(dedup, ["k"], "t", ["a"], "d", bucket_ms=3)
        got = sorted(((r.k, r.valid_from, r.a, r.valid_to, r.is_current) for r in got.collect()),
                     key=repr)
        assert got == brute_versions(rows), seed


def test_neighbours_cross_buckets(spark):
    rows = [(1, ts(t)) for t in (0, 1, 7, 30, 31, 90)] + [(2, ts(5))]
    df = with_bucket(spark.createDataFrame(rows, "k long, t timestamp"), "t", 4)
    n = with_neighbours(df, ["k"], ["t"], [], prev=True, nxt=True)
    got = {(r.k, r.t): (r.prev_t, r.next_t) for r in n.collect()}
    assert got[(1, ts(0))] == (None, ts(1))
    assert got[(1, ts(7))] == (ts(1), ts(30))
    assert got[(1, ts(90))] == (ts(31), None)
    assert got[(2, ts(5))] == (None, None)


def test_change_points_with_null_attributes(spark):
    rows = [(1, ts(0), None), (1, ts(10), None), (1, ts(20), "a"), (1, ts(30), None)]
    df = spark.createDataFrame(rows, "k long, t timestamp, a string")
    got = change_points(df, ["k"], "t", ["a"], bucket_ms=5).orderBy("t").collect()
    assert [(r.t, r.a, r.valid_to) for r in got] == [
        (ts(0), None, ts(20)), (ts(20), "a", ts(30)), (ts(30), None, None)]


def test_loader_cases(spark):
    """A@1,B@2 / A@1,A@3 / delete then recreate / same time, later offset wins."""
    cases = {
        "ab": ([("A", 1, False, 0), ("B", 2, False, 1)], [("A", 1, 2), ("B", 2, None)]),
        "aa": ([("A", 1, False, 0), ("A", 3, False, 1)], [("A", 1, None)]),
        "late": ([("A", 1, False, 0), ("A", 3, False, 1), ("B", 2, False, 2)],
                 [("A", 1, 2), ("B", 2, 3), ("A", 3, None)]),
        "del": ([("A", 1, False, 0), ("A", 2, True, 1)], [("A", 1, 2)]),
        "recreate": ([("A", 1, False, 0), ("A", 2, True, 1), ("A", 3, False, 2)],
                     [("A", 1, 2), ("A", 3, None)]),
        "offset": ([("A", 1, False, 5), ("B", 1, False, 6)], [("B", 1, None)]),
    }
    for name, (rows, want) in cases.items():
        df = spark.createDataFrame([(7, ts(t * 1000), a, d, o) for a, t, d, o in rows],
                                   "k long, t timestamp, a string, d boolean, o long")
        dedup = latest_per_key_time(df, ["k"], "t", "o").drop("o")
        got = scd2_versions(dedup, ["k"], "t", ["a"], "d").orderBy("valid_from").collect()
        expect = [(a, ts(f * 1000), None if e is None else ts(e * 1000)) for a, f, e in want]
        assert [(r.a, r.valid_from, r.valid_to) for r in got] == expect, name
        assert sum(r.is_current for r in got) <= 1


def test_carry_forward_max(spark):
    rows = [(1, ts(t), s) for t, s in ((0, 0), (3, None), (9, 9), (12, None), (40, None))]
    df = with_bucket(spark.createDataFrame(rows, "k long, t timestamp, s long"), "t", 4)
    got = carry_forward_max(df, ["k"], ["t"], "s", "c").orderBy("t").collect()
    assert [r.c for r in got] == [0, 0, 9, 9, 9]


def test_global_positions(spark):
    offsets = [5, 1, 1, 9, 3, 3, 3, 12, 100, 7]
    df = spark.createDataFrame([(o,) for o in offsets], "msg_offset long")
    got = sorted((r.msg_offset, r.position) for r in
                 global_positions(df, "msg_offset", n_buckets=3).collect())
    ordered = sorted(offsets)
    want = sorted((o, ordered.index(o) + 1) for o in offsets)
    assert got == want


def test_latest_per_key_time_collapses_copies(spark):
    rows = [(1, ts(0), "a", 3)] * 5 + [(1, ts(0), "b", 2), (1, ts(1), "c", 1)]
    df = spark.createDataFrame(rows, "k long, t timestamp, a string, o long")
    got = sorted((r.t, r.a) for r in latest_per_key_time(df, ["k"], "t", "o").collect())
    assert got == [(ts(0), "a"), (ts(1), "c")]


def test_exact_percentiles_match_spark_percentile(spark):
    from ridelake.operators.quantiles import exact_percentiles

    rnd = random.Random(7)
    rows = [(rnd.randrange(3), rnd.choice([None, rnd.randrange(50) / 4, rnd.random() * 1000]))
            for _ in range(400)] + [(9, 5.0), (8, None)]
    df = spark.createDataFrame(rows, "g long, v double")
    probs = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", probs, n_buckets=4).collect()}
    want = df.groupBy("g").agg(*[F.percentile("v", F.lit(p)).alias(n) for n, p in probs.items()])
    for w in want.collect():
        if w.p50 is None:
            assert w.g not in got
            continue
        for n in probs:
            assert abs(got[w.g][n] - w[n]) < 1e-9, (w.g, n)
    whole = exact_percentiles(df, [], "v", {"m": 0.5}).first()["m"]
    assert abs(whole - df.agg(F.percentile("v", F.lit(0.5))).first()[0]) < 1e-9


def test_far_future_ends_read_as_open(spark):
    from ridelake.operators.history import interval_join, state_as_of

    versions = spark.createDataFrame(
        [(1, ts(0), dt.datetime(3000, 1, 1), "old-style open end"), (2, ts(0), None, "open")],
        "k long, valid_from timestamp, valid_to timestamp, v string")
    at = F.lit(dt.datetime(2029, 1, 1))
    assert state_as_of(versions, at).count() == 2
    facts = spark.createDataFrame([(1, dt.datetime(2029, 1, 1))], "k long, t timestamp")
    got = interval_join(facts, versions, "k", "k", "t", ["v"]).first()
    assert got.v == "old-style open end"


def test_surrogate_key_lookup_keeps_stored_ids(spark):
    from ridelake.functions.columns import surrogate_id
    from ridelake.operators.vault import surrogate_key_lookup

    hub = spark.createDataFrame([(1, "legacy-id")], "user_id long, id string")
    rows = spark.createDataFrame([(1,), (2,)], "user_id long")
    got = {r.user_id: r.id for r in surrogate_key_lookup(rows, hub, "user_id", "users").collect()}
    want = spark.range(1).select(surrogate_id("users", F.lit(2).cast("long")).alias("x")).first().x
    assert got == {1: "legacy-id", 2: want}


def test_vault_tables_of_hot_and_other_keys_agree(spark):
    from ridelake.operators.vault import link_rows, satellite_rows
    from ridelake.plans.vault import VaultInputs, build_table

    r = random.Random(5)
    rows = [(r.randrange(40), r.choice([None, 1, 2]), r.choice("AB"), r.choice([None, 30]), r.randrange(60) * 900_000, r.random() < 0.2, i)
            for i in range(1500)]
    changes = spark.createDataFrame(rows, "vehicle_id bigint, route_id bigint, license_plate string, capacity int, ms bigint, "
                                          "is_deleted boolean, msg_offset bigint").withColumn("change_time", F.timestamp_millis("ms")).drop("ms")
    one = latest_per_key_time(changes, ["vehicle_id"], "change_time")
    wanted = {"s_vehicles": satellite_rows(SATELLITES["s_vehicles"], one, deduped=True),
              "l_route_vehicle": link_rows(LINKS["l_route_vehicle"], one, deduped=True)}
    for hot_rows in (0, 37, 1 << 20):  # all keys are hot, some, none
        inputs = VaultInputs(spark, "", {"vehicles": changes}, hot_rows=hot_rows)
        for name, rows in wanted.items():
            assert sorted(map(repr, build_table(inputs, name).collect())) == sorted(map(repr, rows.collect()))
