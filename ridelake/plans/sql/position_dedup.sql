-- One row per GPS event from its first delivery, for DuckDB.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) AS k,
         count(*) OVER (PARTITION BY event_id) AS n
  FROM vehicle_positions WHERE event_id IS NOT NULL
)
SELECT event_id, vehicle_id, route_number, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS event_time,
       coordinates.latitude AS latitude, coordinates.longitude AS longitude, speed_kmh,
       passengers_estimated, msg_offset AS first_offset, n AS deliveries
FROM f WHERE k = 1
