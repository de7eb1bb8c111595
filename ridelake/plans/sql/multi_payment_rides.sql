-- Rides charged successfully more than once, for DuckDB.
WITH pc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM payment_changes) WHERE rn = 1
), pays AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY __ts_ms DESC) AS k FROM pc)
  WHERE k = 1 AND __op <> 'd'
), per AS (
  SELECT ride_id, count(*) AS sp, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS charged,
         min(created_at) AS fc, max(created_at) AS lc
  FROM pays WHERE status = 'success' AND ride_id IS NOT NULL
  GROUP BY ride_id HAVING count(*) >= 2
), rc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM ride_changes) WHERE rn = 1
), rl AS (
  SELECT ride_id, __op, fare_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY __ts_ms DESC) AS k FROM rc) WHERE k = 1
), rn AS (
  SELECT ride_id, fare_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY __ts_ms DESC) AS k
    FROM rc WHERE __op <> 'd') WHERE k = 1
)
SELECT p.ride_id, p.sp AS success_payments, p.charged,
       CASE WHEN rl.__op <> 'd' THEN rn.fare_amount END AS fare_amount,
       make_timestamp(p.fc) AS first_charge, make_timestamp(p.lc) AS last_charge
FROM per p JOIN rl USING (ride_id) LEFT JOIN rn USING (ride_id)
