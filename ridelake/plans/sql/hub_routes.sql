-- Hub of routes: every business key seen, first-seen time, for DuckDB.
WITH k AS (
  SELECT route_id, epoch_ms(__ts_ms) AS t FROM route_changes
  UNION ALL
  SELECT route_id, epoch_ms(__ts_ms) AS t FROM vehicle_changes
  UNION ALL
  SELECT route_id, epoch_ms(__ts_ms) AS t FROM ride_changes
)
SELECT md5('routes|' || CAST(route_id AS VARCHAR)) AS id, route_id, min(t) AS load_date, 'transit-cdc' AS load_source
FROM k WHERE route_id IS NOT NULL GROUP BY route_id
