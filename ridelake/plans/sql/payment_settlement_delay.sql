-- Time from first pending to the first later non-pending change, for DuckDB.
WITH pc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM payment_changes) WHERE rn = 1
), f AS (
  SELECT payment_id, min(__ts_ms) AS ps FROM pc WHERE status = 'pending' GROUP BY payment_id
), s AS (
  SELECT pc.payment_id, min(pc.__ts_ms) AS st FROM pc JOIN f USING (payment_id)
  WHERE pc.__ts_ms > f.ps AND (pc.status IS NULL OR pc.status <> 'pending') GROUP BY pc.payment_id
), ss AS (
  SELECT s.payment_id, s.st, pc.status FROM s JOIN pc ON pc.payment_id = s.payment_id AND pc.__ts_ms = s.st
)
SELECT f.payment_id, epoch_ms(f.ps) AS pending_since, epoch_ms(ss.st) AS settled_at,
       CASE WHEN ss.st IS NULL THEN 'pending' ELSE ss.status END AS final_status,
       (ss.st - f.ps) / 1000.0 AS delay_sec
FROM f LEFT JOIN ss USING (payment_id)
