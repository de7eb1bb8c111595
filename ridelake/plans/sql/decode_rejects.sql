-- Messages of the change and GPS topics that fail decoding, for DuckDB.
SELECT * FROM (
  WITH m AS (
  SELECT topic, partition, "offset", decode(value) AS s FROM topic_messages
  WHERE topic = 'pg.public.rides' AND value IS NOT NULL
), j AS (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS js FROM m
), r AS (
  SELECT *, CASE WHEN json_type(js, '$.payload') IS NOT NULL THEN json_extract(js, '$.payload') ELSE js END AS rec
  FROM j
)
  SELECT topic, partition, "offset", CASE WHEN js IS NULL OR rec IS NULL OR json_type(rec) <> 'OBJECT' THEN 'invalid_json'
            WHEN coalesce(json_type(rec, '$.ride_id'), 'NULL') = 'NULL' THEN 'missing_key'
            WHEN NOT ((coalesce(json_type(rec, '$.ride_id'), 'NULL') = 'NULL' OR json_type(rec, '$.ride_id') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.user_id'), 'NULL') = 'NULL' OR json_type(rec, '$.user_id') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(rec, '$.route_id'), 'NULL') = 'NULL' OR json_type(rec, '$.route_id') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(rec, '$.vehicle_id'), 'NULL') = 'NULL' OR json_type(rec, '$.vehicle_id') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(rec, '$.start_time'), 'NULL') = 'NULL' OR json_type(rec, '$.start_time') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(rec, '$.end_time'), 'NULL') = 'NULL' OR json_type(rec, '$.end_time') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(rec, '$.fare_amount'), 'NULL') = 'NULL' OR json_type(rec, '$.fare_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(rec, '$.fare_amount') = 'VARCHAR' AND try_cast(json_extract_string(rec, '$.fare_amount') AS DECIMAL(38,10)) IS NOT NULL))
      AND (coalesce(json_type(rec, '$.__op'), 'NULL') = 'NULL' OR json_type(rec, '$.__op') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.__table'), 'NULL') = 'NULL' OR json_type(rec, '$.__table') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.__ts_ms'), 'NULL') = 'NULL' OR json_type(rec, '$.__ts_ms') IN ('UBIGINT', 'BIGINT'))) THEN 'wrong_type' END AS reason, s AS raw_value FROM r
) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (
  WITH m AS (
  SELECT topic, partition, "offset", decode(value) AS s FROM topic_messages
  WHERE topic = 'pg.public.payments' AND value IS NOT NULL
), j AS (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS js FROM m
), r AS (
  SELECT *, CASE WHEN json_type(js, '$.payload') IS NOT NULL THEN json_extract(js, '$.payload') ELSE js END AS rec
  FROM j
)
  SELECT topic, partition, "offset", CASE WHEN js IS NULL OR rec IS NULL OR json_type(rec) <> 'OBJECT' THEN 'invalid_json'
            WHEN coalesce(json_type(rec, '$.payment_id'), 'NULL') = 'NULL' THEN 'missing_key'
            WHEN NOT ((coalesce(json_type(rec, '$.payment_id'), 'NULL') = 'NULL' OR json_type(rec, '$.payment_id') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.ride_id'), 'NULL') = 'NULL' OR json_type(rec, '$.ride_id') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.user_id'), 'NULL') = 'NULL' OR json_type(rec, '$.user_id') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(rec, '$.amount'), 'NULL') = 'NULL' OR json_type(rec, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(rec, '$.amount') = 'VARCHAR' AND try_cast(json_extract_string(rec, '$.amount') AS DECIMAL(38,10)) IS NOT NULL))
      AND (coalesce(json_type(rec, '$.payment_method'), 'NULL') = 'NULL' OR json_type(rec, '$.payment_method') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.status'), 'NULL') = 'NULL' OR json_type(rec, '$.status') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.created_at'), 'NULL') = 'NULL' OR json_type(rec, '$.created_at') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(rec, '$.__op'), 'NULL') = 'NULL' OR json_type(rec, '$.__op') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.__table'), 'NULL') = 'NULL' OR json_type(rec, '$.__table') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.__ts_ms'), 'NULL') = 'NULL' OR json_type(rec, '$.__ts_ms') IN ('UBIGINT', 'BIGINT'))) THEN 'wrong_type' END AS reason, s AS raw_value FROM r
) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (
  WITH m AS (
  SELECT topic, partition, "offset", decode(value) AS s FROM topic_messages
  WHERE topic = 'pg.public.users' AND value IS NOT NULL
), j AS (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS js FROM m
), r AS (
  SELECT *, CASE WHEN json_type(js, '$.payload') IS NOT NULL THEN json_extract(js, '$.payload') ELSE js END AS rec
  FROM j
)
  SELECT topic, partition, "offset", CASE WHEN js IS NULL OR rec IS NULL OR json_type(rec) <> 'OBJECT' THEN 'invalid_json'
            WHEN coalesce(json_type(rec, '$.user_id'), 'NULL') = 'NULL' THEN 'missing_key'
            WHEN NOT ((coalesce(json_type(rec, '$.user_id'), 'NULL') = 'NULL' OR json_type(rec, '$.user_id') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(rec, '$.name'), 'NULL') = 'NULL' OR json_type(rec, '$.name') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.email'), 'NULL') = 'NULL' OR json_type(rec, '$.email') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.created_at'), 'NULL') = 'NULL' OR json_type(rec, '$.created_at') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(rec, '$.city'), 'NULL') = 'NULL' OR json_type(rec, '$.city') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.__op'), 'NULL') = 'NULL' OR json_type(rec, '$.__op') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.__table'), 'NULL') = 'NULL' OR json_type(rec, '$.__table') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.__ts_ms'), 'NULL') = 'NULL' OR json_type(rec, '$.__ts_ms') IN ('UBIGINT', 'BIGINT'))) THEN 'wrong_type' END AS reason, s AS raw_value FROM r
) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (
  WITH m AS (
  SELECT topic, partition, "offset", decode(value) AS s FROM topic_messages
  WHERE topic = 'pg.public.routes' AND value IS NOT NULL
), j AS (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS js FROM m
), r AS (
  SELECT *, CASE WHEN json_type(js, '$.payload') IS NOT NULL THEN json_extract(js, '$.payload') ELSE js END AS rec
  FROM j
)
  SELECT topic, partition, "offset", CASE WHEN js IS NULL OR rec IS NULL OR json_type(rec) <> 'OBJECT' THEN 'invalid_json'
            WHEN coalesce(json_type(rec, '$.route_id'), 'NULL') = 'NULL' THEN 'missing_key'
            WHEN NOT ((coalesce(json_type(rec, '$.route_id'), 'NULL') = 'NULL' OR json_type(rec, '$.route_id') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(rec, '$.route_number'), 'NULL') = 'NULL' OR json_type(rec, '$.route_number') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.vehicle_type'), 'NULL') = 'NULL' OR json_type(rec, '$.vehicle_type') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.base_fare'), 'NULL') = 'NULL' OR json_type(rec, '$.base_fare') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(rec, '$.base_fare') = 'VARCHAR' AND try_cast(json_extract_string(rec, '$.base_fare') AS DECIMAL(38,10)) IS NOT NULL))
      AND (coalesce(json_type(rec, '$.__op'), 'NULL') = 'NULL' OR json_type(rec, '$.__op') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.__table'), 'NULL') = 'NULL' OR json_type(rec, '$.__table') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.__ts_ms'), 'NULL') = 'NULL' OR json_type(rec, '$.__ts_ms') IN ('UBIGINT', 'BIGINT'))) THEN 'wrong_type' END AS reason, s AS raw_value FROM r
) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (
  WITH m AS (
  SELECT topic, partition, "offset", decode(value) AS s FROM topic_messages
  WHERE topic = 'pg.public.vehicles' AND value IS NOT NULL
), j AS (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS js FROM m
), r AS (
  SELECT *, CASE WHEN json_type(js, '$.payload') IS NOT NULL THEN json_extract(js, '$.payload') ELSE js END AS rec
  FROM j
)
  SELECT topic, partition, "offset", CASE WHEN js IS NULL OR rec IS NULL OR json_type(rec) <> 'OBJECT' THEN 'invalid_json'
            WHEN coalesce(json_type(rec, '$.vehicle_id'), 'NULL') = 'NULL' THEN 'missing_key'
            WHEN NOT ((coalesce(json_type(rec, '$.vehicle_id'), 'NULL') = 'NULL' OR json_type(rec, '$.vehicle_id') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(rec, '$.route_id'), 'NULL') = 'NULL' OR json_type(rec, '$.route_id') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(rec, '$.licence_plate'), 'NULL') = 'NULL' OR json_type(rec, '$.licence_plate') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.capacity'), 'NULL') = 'NULL' OR json_type(rec, '$.capacity') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(rec, '$.__op'), 'NULL') = 'NULL' OR json_type(rec, '$.__op') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.__table'), 'NULL') = 'NULL' OR json_type(rec, '$.__table') = 'VARCHAR')
      AND (coalesce(json_type(rec, '$.__ts_ms'), 'NULL') = 'NULL' OR json_type(rec, '$.__ts_ms') IN ('UBIGINT', 'BIGINT'))) THEN 'wrong_type' END AS reason, s AS raw_value FROM r
) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (
  WITH m AS (
  SELECT topic, partition, "offset", decode(value) AS s FROM topic_messages
  WHERE topic = 'vehicle_positions' AND value IS NOT NULL
), j AS (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS js FROM m
), r AS (
  SELECT *, CASE WHEN json_type(js, '$.payload') IS NOT NULL THEN json_extract(js, '$.payload') ELSE js END AS rec
  FROM j
)
  SELECT topic, partition, "offset", CASE WHEN js IS NULL THEN 'invalid_json'
            WHEN coalesce(json_type(js, '$.event_id'), 'NULL') = 'NULL'
              OR coalesce(json_type(js, '$.vehicle_id'), 'NULL') = 'NULL' THEN 'missing_key'
            WHEN NOT ((coalesce(json_type(js, '$.event_id'), 'NULL') = 'NULL' OR json_type(js, '$.event_id') = 'VARCHAR')
      AND (coalesce(json_type(js, '$.vehicle_id'), 'NULL') = 'NULL' OR json_type(js, '$.vehicle_id') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(js, '$.route_number'), 'NULL') = 'NULL' OR json_type(js, '$.route_number') = 'VARCHAR')
      AND (coalesce(json_type(js, '$.event_type'), 'NULL') = 'NULL' OR json_type(js, '$.event_type') = 'VARCHAR')
      AND (coalesce(json_type(js, '$.speed_kmh'), 'NULL') = 'NULL' OR json_type(js, '$.speed_kmh') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
      AND (coalesce(json_type(js, '$.passengers_estimated'), 'NULL') = 'NULL' OR json_type(js, '$.passengers_estimated') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(js, '$.coordinates'), 'NULL') = 'NULL' OR (json_type(js, '$.coordinates') = 'OBJECT' AND coalesce(json_type(js, '$.coordinates.latitude'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE') AND coalesce(json_type(js, '$.coordinates.longitude'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')))) THEN 'wrong_type' END AS reason, s AS raw_value FROM r
) WHERE reason IS NOT NULL
