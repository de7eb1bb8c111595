-- Silences over fifteen minutes between a vehicle's event times, for DuckDB.
WITH p AS (
  SELECT vehicle_id, CASE WHEN regexp_matches(event_type, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$') THEN try_cast(try_cast(upper(regexp_replace(event_type, '(\.\d{6})\d+', '\1')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS t FROM vehicle_positions WHERE vehicle_id IS NOT NULL
), v AS (
  SELECT DISTINCT vehicle_id, t FROM p WHERE t >= TIMESTAMP '2000-01-01' AND t < TIMESTAMP '2030-01-01'
), l AS (
  SELECT *, lead(t) OVER (PARTITION BY vehicle_id ORDER BY t) AS n FROM v
)
SELECT vehicle_id, t AS gap_start, n AS gap_end, (epoch_us(n) - epoch_us(t)) / 1e6 AS gap_sec
FROM l WHERE n IS NOT NULL AND (epoch_us(n) - epoch_us(t)) / 1e6 > 900
