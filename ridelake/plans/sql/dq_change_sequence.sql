-- Out-of-order change histories, for DuckDB.
SELECT * FROM (
  SELECT 'users' AS entity, CAST(user_id AS VARCHAR) AS key_value, epoch_ms(__ts_ms) AS change_time, __op AS op,
         CASE WHEN __op IN ('u', 'd') AND (pts IS NULL OR pop = 'd') THEN 'orphan_update'
              WHEN __op IN ('c', 'r') AND pts IS NOT NULL AND pop <> 'd' THEN 'repeat_create' END AS issue
  FROM (SELECT *, lag(__op) OVER w AS pop, lag(__ts_ms) OVER w AS pts
        FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM user_changes) WHERE rn = 1) WINDOW w AS (PARTITION BY user_id ORDER BY __ts_ms))
) WHERE issue IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT 'rides' AS entity, ride_id AS key_value, epoch_ms(__ts_ms) AS change_time, __op AS op,
         CASE WHEN __op IN ('u', 'd') AND (pts IS NULL OR pop = 'd') THEN 'orphan_update'
              WHEN __op IN ('c', 'r') AND pts IS NOT NULL AND pop <> 'd' THEN 'repeat_create' END AS issue
  FROM (SELECT *, lag(__op) OVER w AS pop, lag(__ts_ms) OVER w AS pts
        FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM ride_changes) WHERE rn = 1) WINDOW w AS (PARTITION BY ride_id ORDER BY __ts_ms))
) WHERE issue IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT 'payments' AS entity, payment_id AS key_value, epoch_ms(__ts_ms) AS change_time, __op AS op,
         CASE WHEN __op IN ('u', 'd') AND (pts IS NULL OR pop = 'd') THEN 'orphan_update'
              WHEN __op IN ('c', 'r') AND pts IS NOT NULL AND pop <> 'd' THEN 'repeat_create' END AS issue
  FROM (SELECT *, lag(__op) OVER w AS pop, lag(__ts_ms) OVER w AS pts
        FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM payment_changes) WHERE rn = 1) WINDOW w AS (PARTITION BY payment_id ORDER BY __ts_ms))
) WHERE issue IS NOT NULL
