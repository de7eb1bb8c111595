-- Payment outcomes per method and day of creation, for DuckDB.
WITH pc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM payment_changes) WHERE rn = 1
), pays AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY __ts_ms DESC) AS k FROM pc)
  WHERE k = 1 AND __op <> 'd'
)
SELECT CAST(make_timestamp(created_at) AS DATE) AS day, payment_method, count(*) AS payments,
       count(*) FILTER (WHERE status = 'success') AS success,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('success', 'failed', 'pending')) AS other,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'success'), 0) AS DECIMAL(20,2)) AS success_amount
FROM pays GROUP BY 1, 2
