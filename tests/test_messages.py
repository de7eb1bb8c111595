"""Decoding of made-up change and GPS messages (all rows are invented for
the test)."""

import datetime as dt

from ridelake.sources import messages as msg

SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
          "timestamp timestamp, timestampType int")
NOW = dt.datetime(2025, 3, 3, 12)

RIDE = ('{"ride_id":"r1","user_id":1,"route_id":1,"vehicle_id":10,'
        '"start_time":1704096300000000,"end_time":1704096900000000,"fare_amount":"45.00",'
        '"__op":"c","__table":"rides","__ts_ms":1704096300000}')


def log(spark, rows):
    data = [(None, None if v is None else v.encode(), t, 0, i, NOW, 0)
            for i, (t, v) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def test_wrapped_and_bare_give_the_same_row(spark):
    rows = [("pg.public.rides", RIDE), ("pg.public.rides", '{"schema":{},"payload":' + RIDE + "}")]
    out = msg.typed_changes(msg.decode_changes(log(spark, rows), "rides"), "rides")
    a, b = [r.asDict() for r in out.orderBy("offset").collect()]
    a.pop("offset"), b.pop("offset")
    assert a == b
    assert a["start_time"] == dt.datetime(2024, 1, 1, 8, 5)
    assert str(a["fare_amount"]) == "45.00"


def test_rejects_and_tombstones(spark):
    rows = [
        ("pg.public.rides", None),                                  # tombstone: dropped
        ("pg.public.rides", '{"ride_id": "r2", "user_id": 1'),      # truncated
        ("pg.public.rides", '{"user_id": 1, "__op": "c"}'),         # no key
        ("pg.public.rides", '{"ride_id": "r3", "user_id": "n/a"}'),  # wrong type
        ("vehicle_positions", '{"event_id": "e1", "vehicle_id": "16"}'),
        ("vehicle_positions", '{"event_id": "e2"}'),
        ("pg.public.rides", RIDE),
    ]
    got = {(r.offset, r.reason) for r in msg.rejects(log(spark, rows)).collect()}
    assert got == {(1, "invalid_json"), (2, "missing_key"), (3, "wrong_type"),
                   (4, "wrong_type"), (5, "missing_key")}
    decoded = msg.decode_changes(log(spark, rows), "rides").collect()
    assert [r.ride_id for r in decoded] == ["r1"]


def test_gps_time_with_offset(spark):
    ev = ('{"event_id":"e1","vehicle_id":10,"route_number":"A-1",'
          '"event_type":"2024-01-01T03:00:00.123456789+03:00",'
          '"coordinates":{"latitude":55.75,"longitude":37.62},"speed_kmh":10.0,'
          '"passengers_estimated":10,"firmware":"v2"}')
    out = msg.flat_gps(msg.decode_gps(log(spark, [("vehicle_positions", ev)]))).first()
    assert out.event_time == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert (out.latitude, out.longitude, out.vehicle_id) == (55.75, 37.62, 10)


def test_envelopes(spark):
    env = ('{"before":{"user_id":5,"city":"A"},"after":null,"source":{"table":"users"},'
           '"op":"d","ts_ms":1704096600000}')
    out = msg.unwrap_envelopes(log(spark, [("cdc.raw.users", env), ("cdc.raw.users", None)]))
    rows = out.collect()
    assert len(rows) == 1
    assert (rows[0].row_key, rows[0].op, rows[0].source_table) == ("5", "d", "users")
    assert '"city":"A"' in rows[0].row_json
