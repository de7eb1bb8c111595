-- Type-2 rides satellite straight from the change log, for DuckDB.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM ride_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(start_time) OVER w AS p_start_time, lag(end_time) OVER w AS p_end_time, lag(fare_amount) OVER w AS p_fare_amount, lag(__op = 'd') OVER w AS p_del
  FROM d WINDOW w AS (PARTITION BY ride_id ORDER BY __ts_ms)
), c AS (
  SELECT * FROM l WHERE k = 1 OR start_time IS DISTINCT FROM p_start_time OR end_time IS DISTINCT FROM p_end_time OR fare_amount IS DISTINCT FROM p_fare_amount OR (__op = 'd') IS DISTINCT FROM p_del
), v AS (
  SELECT *, lead(__ts_ms) OVER (PARTITION BY ride_id ORDER BY __ts_ms) AS nxt FROM c
)
SELECT md5('rides|' || ride_id) AS id, ride_id, make_timestamp(start_time) AS start_time, make_timestamp(end_time) AS end_time, fare_amount,
       epoch_ms(__ts_ms) AS valid_from, epoch_ms(nxt) AS valid_to, nxt IS NULL AS is_current
FROM v WHERE __op <> 'd'
