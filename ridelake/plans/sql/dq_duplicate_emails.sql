-- Emails held by more than one current user, for DuckDB.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM user_changes) WHERE rn = 1
), cur AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY __ts_ms DESC) AS k FROM d)
  WHERE k = 1 AND __op <> 'd'
)
SELECT email, count(*) AS users, min(user_id) AS first_user_id, max(user_id) AS last_user_id
FROM cur WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2
