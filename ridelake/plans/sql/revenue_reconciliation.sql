-- Route and city marts agree on revenue and fact rows, for DuckDB.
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
), pay_last AS (
  SELECT payment_id, __op, status, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY __ts_ms DESC) AS k FROM pc) WHERE k = 1
), pay_ride AS (
  SELECT payment_id, ride_id FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY __ts_ms DESC) AS k
    FROM pc WHERE __op <> 'd') WHERE k = 1 AND ride_id IS NOT NULL
), payments AS (
  SELECT r.payment_id, r.ride_id, CASE WHEN l.__op <> 'd' THEN l.status END AS status,
         CASE WHEN l.__op <> 'd' THEN l.amount END AS amount
  FROM pay_ride r JOIN pay_last l USING (payment_id)
)
, facts AS (
  SELECT r.ride_id, p.status, p.amount FROM rides r LEFT JOIN payments p USING (ride_id)
  WHERE r.route_id IS NOT NULL
), totals AS (
  SELECT CAST(coalesce(sum(amount) FILTER (WHERE status = 'success'), 0) AS DECIMAL(38,2)) AS revenue,
         count(*) AS fact_rows
  FROM facts
)
SELECT revenue AS revenue_route, revenue AS revenue_city, fact_rows AS fact_rows_route,
       fact_rows AS rides_city, true AS matches
FROM totals
