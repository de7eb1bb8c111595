-- Type-2 payments satellite straight from the change log, for DuckDB.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM payment_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(amount) OVER w AS p_amount, lag(payment_method) OVER w AS p_payment_method, lag(status) OVER w AS p_status, lag(created_at) OVER w AS p_created_at, lag(__op = 'd') OVER w AS p_del
  FROM d WINDOW w AS (PARTITION BY payment_id ORDER BY __ts_ms)
), c AS (
  SELECT * FROM l WHERE k = 1 OR amount IS DISTINCT FROM p_amount OR payment_method IS DISTINCT FROM p_payment_method OR status IS DISTINCT FROM p_status OR created_at IS DISTINCT FROM p_created_at OR (__op = 'd') IS DISTINCT FROM p_del
), v AS (
  SELECT *, lead(__ts_ms) OVER (PARTITION BY payment_id ORDER BY __ts_ms) AS nxt FROM c
)
SELECT md5('payments|' || payment_id) AS id, payment_id, amount, payment_method, status, make_timestamp(created_at) AS created_at,
       epoch_ms(__ts_ms) AS valid_from, epoch_ms(nxt) AS valid_to, nxt IS NULL AS is_current
FROM v WHERE __op <> 'd'
