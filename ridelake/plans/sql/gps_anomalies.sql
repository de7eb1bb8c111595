-- Implausible GPS readings, one row per delivery and reason, for DuckDB.
WITH p AS (
  SELECT DISTINCT ON (msg_offset) * FROM vehicle_positions
), t AS (
  SELECT *, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM p
)
SELECT msg_offset, 'negative_speed' AS reason, event_id, vehicle_id FROM t WHERE speed_kmh < 0
UNION ALL
SELECT msg_offset, 'excess_speed', event_id, vehicle_id FROM t WHERE speed_kmh > 120
UNION ALL
SELECT msg_offset, 'zero_coordinates', event_id, vehicle_id FROM t
WHERE coordinates.latitude = 0 AND coordinates.longitude = 0
UNION ALL
SELECT msg_offset, 'missing_coordinates', event_id, vehicle_id FROM t
WHERE coordinates IS NULL OR coordinates.latitude IS NULL OR coordinates.longitude IS NULL
UNION ALL
SELECT msg_offset, 'bad_time', event_id, vehicle_id FROM t WHERE t IS NULL
UNION ALL
SELECT msg_offset, 'time_out_of_range', event_id, vehicle_id FROM t
WHERE t < TIMESTAMP '2000-01-01' OR t >= TIMESTAMP '2030-01-01'
