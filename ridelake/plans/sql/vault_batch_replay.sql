-- Payment satellite after each of seven arrival batches, for DuckDB.
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY msg_offset) AS num, count(*) OVER () AS n FROM payment_changes
), b AS (
  SELECT *, CAST(floor(7 * (num - 1) / n) + 1 AS INTEGER) AS batch FROM numbered
), upto AS (
  SELECT CAST(range + 1 AS INTEGER) AS upto FROM range(7)
), r AS (
  SELECT u.upto, b.* FROM upto u JOIN b ON b.batch <= u.upto
), d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY upto, payment_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM r) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(amount) OVER w AS p1, lag(payment_method) OVER w AS p2,
         lag(status) OVER w AS p3, lag(created_at) OVER w AS p4, lag(__op = 'd') OVER w AS pd
  FROM d WINDOW w AS (PARTITION BY upto, payment_id ORDER BY __ts_ms)
), c AS (
  SELECT * FROM l
  WHERE k = 1 OR amount IS DISTINCT FROM p1 OR payment_method IS DISTINCT FROM p2
     OR status IS DISTINCT FROM p3 OR created_at IS DISTINCT FROM p4 OR (__op = 'd') IS DISTINCT FROM pd
), v AS (
  SELECT *, lead(__ts_ms) OVER (PARTITION BY upto, payment_id ORDER BY __ts_ms) AS nxt FROM c
)
SELECT upto AS batch, count(*) AS versions, count(*) FILTER (WHERE nxt IS NULL) AS current,
       count(*) FILTER (WHERE nxt IS NULL AND status = 'pending') AS pending_current
FROM v WHERE __op <> 'd' GROUP BY upto
