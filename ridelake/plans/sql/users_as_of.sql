-- Users as they stood at 2025-03-06 12:00 UTC, for DuckDB.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM user_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(name) OVER w AS p1, lag(email) OVER w AS p2,
         lag(created_at) OVER w AS p3, lag(city) OVER w AS p4, lag(__op = 'd') OVER w AS pd
  FROM d WHERE epoch_ms(__ts_ms) <= TIMESTAMP '2025-03-06 12:00:00'
  WINDOW w AS (PARTITION BY user_id ORDER BY __ts_ms)
), c AS (
  SELECT * FROM l WHERE k = 1 OR name IS DISTINCT FROM p1 OR email IS DISTINCT FROM p2
     OR created_at IS DISTINCT FROM p3 OR city IS DISTINCT FROM p4 OR (__op = 'd') IS DISTINCT FROM pd
), v AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY __ts_ms DESC) AS r FROM c
)
SELECT user_id, name, email, make_timestamp(created_at) AS created_at, city,
       epoch_ms(__ts_ms) AS valid_from
FROM v WHERE r = 1 AND __op <> 'd'
