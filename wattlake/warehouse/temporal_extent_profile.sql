-- The span of every timestamp column, and of each dataset. (DuckDB)
WITH spans (schema_name, table_name, column_name, min_time, max_time) AS (
    SELECT 'gas', 'gas_flows', 'periodfrom', min(periodfrom), max(periodfrom) FROM gas_flows
    UNION ALL SELECT 'gas', 'gas_flows', 'periodto', min(periodto), max(periodto) FROM gas_flows
    UNION ALL SELECT 'gas', 'gas_flows', 'lastupdate', min(lastupdate), max(lastupdate) FROM gas_flows
    UNION ALL SELECT 'households', 'meter_readings', 'read_at', min(read_at), max(read_at) FROM meter_readings
    UNION ALL SELECT 'weather', 'weather_grid', 'valid_time', min(valid_time), max(valid_time) FROM weather_grid
    UNION ALL SELECT 'power', 'power_series', 'ts', min(ts), max(ts) FROM power_series
    UNION ALL SELECT 'power', 'power_series', 'fetched_at', min(fetched_at), max(fetched_at) FROM power_series
    UNION ALL SELECT 'public', 'registry_updates', 'submitted_at', min(submitted_at), max(submitted_at)
    FROM registry_updates
)
SELECT * FROM spans
UNION ALL
SELECT schema_name, 'OVERALL', 'OVERALL', min(min_time), max(max_time)
FROM spans WHERE min_time IS NOT NULL GROUP BY schema_name
