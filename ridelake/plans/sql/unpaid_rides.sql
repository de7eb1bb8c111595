-- Finished rides without a successful payment, for DuckDB.
WITH rc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM ride_changes) WHERE rn = 1
), rides AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY __ts_ms DESC) AS k FROM rc)
  WHERE k = 1 AND __op <> 'd'
), pc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM payment_changes) WHERE rn = 1
), pays AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY __ts_ms DESC) AS k FROM pc)
  WHERE k = 1 AND __op <> 'd'
), pr AS (
  SELECT ride_id, count(*) AS n, count(*) FILTER (WHERE status = 'success') AS s,
         first(status ORDER BY created_at DESC NULLS LAST, payment_id DESC) AS last_status
  FROM pays WHERE ride_id IS NOT NULL GROUP BY ride_id
)
SELECT r.ride_id, r.user_id, r.route_id, make_timestamp(r.start_time) AS start_time,
       make_timestamp(r.end_time) AS end_time, r.fare_amount, coalesce(pr.n, 0) AS payments,
       pr.last_status
FROM rides r LEFT JOIN pr USING (ride_id)
WHERE r.end_time IS NOT NULL AND coalesce(pr.s, 0) = 0
