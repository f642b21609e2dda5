-- Output less consumption per area, time and production type. (DuckDB)
WITH cells AS (
    SELECT * FROM power_series
    QUALIFY row_number() OVER (PARTITION BY area, dataset, column_label, ts ORDER BY fetched_at DESC) = 1
),
named AS (
    SELECT *, replace(lower(trim(regexp_replace(column_label, '[(),'']', '', 'g'))), ' ', '_') AS name
    FROM cells WHERE dataset = 'generation'
)
SELECT area, ts, regexp_replace(name, '_actual_(aggregated|consumption)$', '') AS production_type,
       sum(coalesce(cell_value, 0) * if(suffix(name, '_actual_consumption'), -1, 1)) AS net_mw
FROM named
GROUP BY ALL
