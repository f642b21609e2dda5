-- Null, repeated and conflicting keys of the time series tables. (DuckDB)
WITH keys (table_name, has_null, n_rows, n_variants) AS (
    SELECT 'gas_flows', false, count(*), count(DISTINCT gas_flows)
    FROM gas_flows GROUP BY indicator_name, operatorkey, pointkey, directionkey, periodfrom
    UNION ALL
    SELECT 'meter_readings', read_at IS NULL, count(*), count(DISTINCT meter_readings)
    FROM meter_readings GROUP BY lclid, read_at
    UNION ALL
    SELECT 'weather_grid', false, count(*), count(DISTINCT weather_grid)
    FROM weather_grid GROUP BY valid_time, latitude, longitude
    UNION ALL
    SELECT 'power_series', false, count(*), count(DISTINCT power_series)
    FROM power_series GROUP BY area, dataset, column_label, ts
),
checked AS (SELECT unnest(['gas_flows', 'meter_readings', 'weather_grid', 'power_series']) AS table_name)
SELECT table_name,
       coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
       coalesce(sum(n_rows) FILTER (has_null), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (NOT has_null) AS distinct_keys,
       count(*) FILTER (NOT has_null AND n_rows > 1) AS repeated_keys,
       count(*) FILTER (NOT has_null AND n_variants > 1) AS conflicting_keys
FROM checked LEFT JOIN keys USING (table_name)
GROUP BY table_name
