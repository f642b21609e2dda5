-- Generation per plant, from headers that name the plant and its type. (DuckDB)
WITH cells AS (
    SELECT * FROM power_series
    QUALIFY row_number() OVER (PARTITION BY area, dataset, column_label, ts ORDER BY fetched_at DESC) = 1
),
plants AS (
    SELECT *, regexp_extract(column_label, '(?s)^\(''(.*)'', ''(.*)''\)$', ['name', 'kind']) AS plant
    FROM cells
    WHERE dataset = 'per_plant' AND column_label LIKE '(''%'', ''%'')'
)
SELECT area AS country, plant.name AS plant_name, plant.kind AS plant_type, ts, coalesce(cell_value, 0) AS value
FROM plants
