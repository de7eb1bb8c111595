-- Link l_ride_payment straight from the change log, for DuckDB.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM payment_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(ride_id) OVER w AS p
  FROM d WHERE __op <> 'd' WINDOW w AS (PARTITION BY payment_id ORDER BY __ts_ms)
)
SELECT md5('l_ride_payment|' || payment_id) AS id, payment_id, ride_id, epoch_ms(__ts_ms) AS load_date
FROM l WHERE k = 1 OR ride_id IS DISTINCT FROM p
