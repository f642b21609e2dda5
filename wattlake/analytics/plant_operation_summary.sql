-- Reported and running hours, starts, energy and peak of each power plant. (DuckDB)
WITH cells AS (
    SELECT *, regexp_extract(column_label, '(?s)^\(''(.*)'', ''(.*)''\)$', ['name', 'type']) AS plant
    FROM power_series
    WHERE dataset = 'per_plant' AND column_label LIKE '(''%'', ''%'')'
    QUALIFY row_number() OVER (PARTITION BY area, column_label, ts ORDER BY fetched_at DESC) = 1
),
hours AS (
    SELECT area AS country, plant.name AS plant_name, plant.type AS plant_type,
           date_trunc('hour', ts) AS hour, avg(cell_value) AS mw
    FROM cells
    WHERE cell_value IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *, lag(mw) OVER (PARTITION BY country, plant_name, plant_type ORDER BY hour) AS previous_mw FROM hours
)
SELECT country, plant_name, plant_type, count(*) AS n_hours, count(*) FILTER (mw > 0) AS n_running_hours,
       count(*) FILTER (mw > 0 AND previous_mw <= 0) AS n_starts, sum(mw) AS energy_mwh, max(mw) AS peak_mw
FROM changes
GROUP BY ALL
