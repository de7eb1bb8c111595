-- Route numbers shared by several current routes, for DuckDB.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM route_changes) WHERE rn = 1
), cur AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY __ts_ms DESC) AS k FROM d)
  WHERE k = 1 AND __op <> 'd'
)
SELECT lower(trim(route_number)) AS number_key, count(*) AS routes,
       list_sort(list(route_id)) AS route_ids, count(DISTINCT route_number) AS spellings
FROM cur WHERE route_number IS NOT NULL
GROUP BY lower(trim(route_number)) HAVING count(*) >= 2
