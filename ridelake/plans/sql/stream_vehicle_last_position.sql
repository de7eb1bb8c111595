-- Latest position per vehicle, for DuckDB.
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM vehicle_positions WHERE vehicle_id IS NOT NULL
)
SELECT vehicle_id, event_id, t AS event_time, coordinates.latitude AS latitude,
       coordinates.longitude AS longitude, speed_kmh, msg_offset
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY t DESC, msg_offset DESC) AS k
      FROM p WHERE t >= TIMESTAMP '2000-01-01' AND t < TIMESTAMP '2030-01-01')
WHERE k = 1
