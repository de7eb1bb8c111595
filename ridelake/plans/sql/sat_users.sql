-- Type-2 users satellite straight from the change log, for DuckDB.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM user_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(name) OVER w AS p_name, lag(email) OVER w AS p_email, lag(created_at) OVER w AS p_created_at, lag(city) OVER w AS p_city, lag(__op = 'd') OVER w AS p_del
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY __ts_ms)
), c AS (
  SELECT * FROM l WHERE k = 1 OR name IS DISTINCT FROM p_name OR email IS DISTINCT FROM p_email OR created_at IS DISTINCT FROM p_created_at OR city IS DISTINCT FROM p_city OR (__op = 'd') IS DISTINCT FROM p_del
), v AS (
  SELECT *, lead(__ts_ms) OVER (PARTITION BY user_id ORDER BY __ts_ms) AS nxt FROM c
)
SELECT md5('users|' || CAST(user_id AS VARCHAR)) AS id, user_id, name, email, make_timestamp(created_at) AS created_at, city,
       epoch_ms(__ts_ms) AS valid_from, epoch_ms(nxt) AS valid_to, nxt IS NULL AS is_current
FROM v WHERE __op <> 'd'
