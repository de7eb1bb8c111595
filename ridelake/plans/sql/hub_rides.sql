-- Hub of rides: every business key seen, first-seen time, for DuckDB.
WITH k AS (
  SELECT ride_id, epoch_ms(__ts_ms) AS t FROM ride_changes
  UNION ALL
  SELECT ride_id, epoch_ms(__ts_ms) AS t FROM payment_changes
)
SELECT md5('rides|' || ride_id) AS id, ride_id, min(t) AS load_date, 'transit-cdc' AS load_source
FROM k WHERE ride_id IS NOT NULL GROUP BY ride_id
