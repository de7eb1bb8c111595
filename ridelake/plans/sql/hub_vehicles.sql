-- Hub of vehicles: every business key seen, first-seen time, for DuckDB.
WITH k AS (
  SELECT vehicle_id, epoch_ms(__ts_ms) AS t FROM vehicle_changes
  UNION ALL
  SELECT vehicle_id, epoch_ms(__ts_ms) AS t FROM ride_changes
  UNION ALL
  SELECT vehicle_id AS vehicle_id, t FROM (SELECT vehicle_id, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM vehicle_positions)
  WHERE t >= TIMESTAMP '2000-01-01' AND t < TIMESTAMP '2030-01-01'
)
SELECT md5('vehicles|' || CAST(vehicle_id AS VARCHAR)) AS id, vehicle_id, min(t) AS load_date, 'transit-cdc' AS load_source
FROM k WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
