-- Flow times price difference per directed border and day. (DuckDB)
WITH cells AS (
    SELECT *, date_trunc('hour', ts) AS hour FROM power_series
    QUALIFY row_number() OVER (PARTITION BY area, dataset, column_label, ts ORDER BY fetched_at DESC) = 1
),
prices AS (
    SELECT area, hour, avg(cell_value) AS price FROM cells
    WHERE dataset = 'day_ahead_prices' AND column_label = '0' AND cell_value IS NOT NULL
    GROUP BY ALL
),
flows AS (
    SELECT area AS from_area, column_label AS to_area, hour, avg(cell_value) AS mwh FROM cells
    WHERE dataset = 'crossborder_flows' AND cell_value IS NOT NULL
    GROUP BY ALL
)
SELECT from_area, to_area, flows.hour::DATE AS day, count(*) AS n_hours,
       count(*) FILTER (mwh * (receiver.price - sender.price) < 0) AS n_adverse_hours,
       sum(mwh) AS energy_mwh, sum(mwh * (receiver.price - sender.price)) AS income_eur
FROM flows
JOIN prices AS sender ON sender.area = from_area AND sender.hour = flows.hour
JOIN prices AS receiver ON receiver.area = to_area AND receiver.hour = flows.hour
GROUP BY ALL
