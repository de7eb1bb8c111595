-- Hub of payments: every business key seen, first-seen time, for DuckDB.
WITH k AS (
  SELECT payment_id, epoch_ms(__ts_ms) AS t FROM payment_changes
)
SELECT md5('payments|' || payment_id) AS id, payment_id, min(t) AS load_date, 'transit-cdc' AS load_source
FROM k WHERE payment_id IS NOT NULL GROUP BY payment_id
