-- Type-2 routes satellite straight from the change log, for DuckDB.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM route_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(route_number) OVER w AS p_route_number, lag(vehicle_type) OVER w AS p_vehicle_type, lag(base_fare) OVER w AS p_base_fare, lag(__op = 'd') OVER w AS p_del
  FROM d WINDOW w AS (PARTITION BY route_id ORDER BY __ts_ms)
), c AS (
  SELECT * FROM l WHERE k = 1 OR route_number IS DISTINCT FROM p_route_number OR vehicle_type IS DISTINCT FROM p_vehicle_type OR base_fare IS DISTINCT FROM p_base_fare OR (__op = 'd') IS DISTINCT FROM p_del
), v AS (
  SELECT *, lead(__ts_ms) OVER (PARTITION BY route_id ORDER BY __ts_ms) AS nxt FROM c
)
SELECT md5('routes|' || CAST(route_id AS VARCHAR)) AS id, route_id, route_number, vehicle_type, base_fare,
       epoch_ms(__ts_ms) AS valid_from, epoch_ms(nxt) AS valid_to, nxt IS NULL AS is_current
FROM v WHERE __op <> 'd'
