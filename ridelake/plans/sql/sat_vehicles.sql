-- Type-2 vehicles satellite straight from the change log, for DuckDB.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, __ts_ms ORDER BY msg_offset DESC) AS rn
    FROM vehicle_changes) WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER w AS k, lag(licence_plate) OVER w AS p_licence_plate, lag(capacity) OVER w AS p_capacity, lag(__op = 'd') OVER w AS p_del
  FROM d WINDOW w AS (PARTITION BY vehicle_id ORDER BY __ts_ms)
), c AS (
  SELECT * FROM l WHERE k = 1 OR licence_plate IS DISTINCT FROM p_licence_plate OR capacity IS DISTINCT FROM p_capacity OR (__op = 'd') IS DISTINCT FROM p_del
), v AS (
  SELECT *, lead(__ts_ms) OVER (PARTITION BY vehicle_id ORDER BY __ts_ms) AS nxt FROM c
)
SELECT md5('vehicles|' || CAST(vehicle_id AS VARCHAR)) AS id, vehicle_id, licence_plate AS license_plate, capacity,
       epoch_ms(__ts_ms) AS valid_from, epoch_ms(nxt) AS valid_to, nxt IS NULL AS is_current
FROM v WHERE __op <> 'd'
