-- GPS messages decoded strictly into flat rows, for DuckDB.
WITH m AS (
  SELECT topic, partition, "offset", decode(value) AS s FROM topic_messages
  WHERE topic = 'vehicle_positions' AND value IS NOT NULL
), j AS (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS js FROM m
), r AS (
  SELECT *, CASE WHEN json_type(js, '$.payload') IS NOT NULL THEN json_extract(js, '$.payload') ELSE js END AS rec
  FROM j
), c AS (
  SELECT *, CASE WHEN js IS NULL THEN 'invalid_json'
            WHEN coalesce(json_type(js, '$.event_id'), 'NULL') = 'NULL'
              OR coalesce(json_type(js, '$.vehicle_id'), 'NULL') = 'NULL' THEN 'missing_key'
            WHEN NOT ((coalesce(json_type(js, '$.event_id'), 'NULL') = 'NULL' OR json_type(js, '$.event_id') = 'VARCHAR')
      AND (coalesce(json_type(js, '$.vehicle_id'), 'NULL') = 'NULL' OR json_type(js, '$.vehicle_id') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(js, '$.route_number'), 'NULL') = 'NULL' OR json_type(js, '$.route_number') = 'VARCHAR')
      AND (coalesce(json_type(js, '$.event_type'), 'NULL') = 'NULL' OR json_type(js, '$.event_type') = 'VARCHAR')
      AND (coalesce(json_type(js, '$.speed_kmh'), 'NULL') = 'NULL' OR json_type(js, '$.speed_kmh') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
      AND (coalesce(json_type(js, '$.passengers_estimated'), 'NULL') = 'NULL' OR json_type(js, '$.passengers_estimated') IN ('UBIGINT', 'BIGINT'))
      AND (coalesce(json_type(js, '$.coordinates'), 'NULL') = 'NULL' OR (json_type(js, '$.coordinates') = 'OBJECT' AND coalesce(json_type(js, '$.coordinates.latitude'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE') AND coalesce(json_type(js, '$.coordinates.longitude'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')))) THEN 'wrong_type' END AS reason,
         (SELECT CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END FROM (SELECT json_extract_string(js, '$.event_type') AS event_type)) AS event_time
  FROM r
)
SELECT partition, "offset", json_extract_string(js, '$.event_id') AS event_id,
       CAST(json_extract(js, '$.vehicle_id') AS BIGINT) AS vehicle_id,
       json_extract_string(js, '$.route_number') AS route_number,
       event_time,
       CAST(json_extract(js, '$.coordinates.latitude') AS DOUBLE) AS latitude,
       CAST(json_extract(js, '$.coordinates.longitude') AS DOUBLE) AS longitude,
       CAST(json_extract(js, '$.speed_kmh') AS DOUBLE) AS speed_kmh,
       CAST(json_extract(js, '$.passengers_estimated') AS INTEGER) AS passengers_estimated
FROM c WHERE reason IS NULL
