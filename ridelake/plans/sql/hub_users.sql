-- Hub of users: every business key seen, first-seen time, for DuckDB.
WITH k AS (
  SELECT user_id, epoch_ms(__ts_ms) AS t FROM user_changes
  UNION ALL
  SELECT user_id, epoch_ms(__ts_ms) AS t FROM ride_changes
  UNION ALL
  SELECT user_id, epoch_ms(__ts_ms) AS t FROM payment_changes
)
SELECT md5('users|' || CAST(user_id AS VARCHAR)) AS id, user_id, min(t) AS load_date, 'transit-cdc' AS load_source
FROM k WHERE user_id IS NOT NULL GROUP BY user_id
