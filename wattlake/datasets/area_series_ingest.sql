-- Price, load and forecast cells under clean series names. (DuckDB)
WITH cells AS (
    SELECT * FROM power_series
    QUALIFY row_number() OVER (PARTITION BY area, dataset, column_label, ts ORDER BY fetched_at DESC) = 1
)
SELECT dataset, area, column_label, ts,
       coalesce(nullif(replace(lower(trim(regexp_replace(column_label, '[(),'']', '', 'g'))), ' ', '_'), '0'), 'value')
           AS series,
       coalesce(cell_value, 0) AS value
FROM cells
WHERE dataset IN ('day_ahead_prices', 'load', 'load_forecast', 'generation_forecast', 'wind_and_solar_forecast')
