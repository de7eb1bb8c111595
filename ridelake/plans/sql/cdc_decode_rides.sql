-- Rides change messages, wrapped or bare, decoded strictly, for DuckDB.
WITH m AS (
  SELECT topic, partition, "offset", decode(value) AS s FROM topic_messages
  WHERE topic = 'pg.public.rides' AND value IS NOT NULL
), j AS (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS js FROM m
), r AS (
  SELECT *, CASE WHEN json_type(js, '$.payload') IS NOT NULL THEN json_extract(js, '$.payload') ELSE js END AS rec
  FROM j
), c AS (
  SELECT *, CASE WHEN js IS NULL OR rec IS NULL OR json_type(rec) <> 'OBJECT' THEN 'invalid_json'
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
      AND (coalesce(json_type(rec, '$.__ts_ms'), 'NULL') = 'NULL' OR json_type(rec, '$.__ts_ms') IN ('UBIGINT', 'BIGINT'))) THEN 'wrong_type' END AS reason
  FROM r
)
SELECT partition, "offset", json_extract_string(rec, '$.ride_id') AS ride_id, CAST(json_extract(rec, '$.user_id') AS BIGINT) AS user_id, CAST(json_extract(rec, '$.route_id') AS BIGINT) AS route_id, CAST(json_extract(rec, '$.vehicle_id') AS BIGINT) AS vehicle_id, make_timestamp(CAST(json_extract(rec, '$.start_time') AS BIGINT)) AS start_time, make_timestamp(CAST(json_extract(rec, '$.end_time') AS BIGINT)) AS end_time, CAST(json_extract_string(rec, '$.fare_amount') AS DECIMAL(10,2)) AS fare_amount,
       json_extract_string(rec, '$.__op') AS op, epoch_ms(CAST(json_extract(rec, '$.__ts_ms') AS BIGINT)) AS change_time
FROM c WHERE reason IS NULL
