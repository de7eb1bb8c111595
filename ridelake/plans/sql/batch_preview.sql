-- The first twenty ride changes in log order, for DuckDB.
SELECT * FROM ride_changes ORDER BY msg_offset LIMIT 20
