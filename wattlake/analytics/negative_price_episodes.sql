-- Runs of consecutive hours with a day-ahead price below zero. (DuckDB)
WITH cells AS (
    SELECT *, date_trunc('hour', ts) AS hour FROM power_series
    QUALIFY row_number() OVER (PARTITION BY area, dataset, column_label, ts ORDER BY fetched_at DESC) = 1
),
prices AS (
    SELECT area, hour, avg(cell_value) AS price FROM cells
    WHERE dataset = 'day_ahead_prices' AND column_label = '0' AND cell_value IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY area ORDER BY hour)) AS episode
    FROM prices WHERE price < 0
)
SELECT area, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_hours, min(price) AS lowest_price
FROM numbered
GROUP BY area, episode
