-- Moves between cities from the user history, for DuckDB.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM user_changes) WHERE rn = 1
), l AS (
  SELECT user_id, lower(trim(city)) AS c,
         lag(lower(trim(city))) OVER (PARTITION BY user_id ORDER BY __ts_ms) AS p
  FROM d WHERE __op <> 'd'
)
SELECT p AS from_city, c AS to_city, count(*) AS moves, count(DISTINCT user_id) AS users
FROM l WHERE p IS NOT NULL AND c IS NOT NULL AND p <> c GROUP BY p, c
