-- Rows written and stored by four updates of three datasets. (DuckDB)
WITH counts AS (
    SELECT (SELECT count(*) FROM area_shapes WHERE layer = 'nuts') AS regions,
           (SELECT count(read_at) FROM meter_readings) AS households,
           count(*) FILTER (valid_time < '2024-04-01') AS early,
           count(*) FILTER (valid_time < '2024-04-29') AS weather
    FROM (SELECT DISTINCT * FROM weather_grid WHERE valid_time >= '2022-01-01')
)
SELECT 1 AS run_no, 'regions' AS dataset, regions AS rows_written, regions AS rows_total FROM counts
UNION ALL SELECT 1, 'weather', early, early FROM counts
UNION ALL SELECT 2, 'regions', 0, regions FROM counts
UNION ALL SELECT 2, 'households', households, households FROM counts
UNION ALL SELECT 2, 'weather', weather - early, weather FROM counts
UNION ALL SELECT 3, 'regions', 0, regions FROM counts
UNION ALL SELECT 3, 'households', 0, households FROM counts
UNION ALL SELECT 3, 'weather', 0, weather FROM counts
UNION ALL SELECT 4, 'households', households, households FROM counts
