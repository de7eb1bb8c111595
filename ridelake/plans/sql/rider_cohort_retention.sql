-- Riders of each first-ride cohort active on each later day, for DuckDB.
WITH rc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM ride_changes) WHERE rn = 1
), rides AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY __ts_ms DESC) AS k FROM rc)
  WHERE k = 1 AND __op <> 'd'
), ud AS (
  SELECT DISTINCT user_id, CAST(make_timestamp(start_time) AS DATE) AS day
  FROM rides WHERE user_id IS NOT NULL AND start_time IS NOT NULL
), c AS (
  SELECT user_id, min(day) AS cohort_day FROM ud GROUP BY user_id
), sz AS (
  SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY cohort_day
)
SELECT c.cohort_day, CAST(ud.day - c.cohort_day AS INTEGER) AS day_offset, count(*) AS riders,
       sz.cohort_size
FROM ud JOIN c USING (user_id) JOIN sz USING (cohort_day)
GROUP BY c.cohort_day, ud.day - c.cohort_day, sz.cohort_size
