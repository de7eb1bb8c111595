-- Base-fare changes per route, for DuckDB.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM route_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(base_fare) OVER w AS p
  FROM d WHERE __op <> 'd' WINDOW w AS (PARTITION BY route_id ORDER BY __ts_ms)
)
SELECT route_id, epoch_ms(__ts_ms) AS changed_at, p AS old_fare, base_fare AS new_fare,
       CASE WHEN p <> 0 THEN CAST(base_fare - p AS DOUBLE) / CAST(p AS DOUBLE) * 100 END AS pct_change
FROM l WHERE k > 1 AND base_fare IS DISTINCT FROM p
