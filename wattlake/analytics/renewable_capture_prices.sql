-- Output-weighted and plain mean prices per area, month and weather-driven production type. (DuckDB)
WITH cells AS (
    SELECT *, date_trunc('hour', ts) AS hour FROM power_series
    QUALIFY row_number() OVER (PARTITION BY area, dataset, column_label, ts ORDER BY fetched_at DESC) = 1
),
prices AS (
    SELECT area, hour, avg(cell_value) AS price FROM cells
    WHERE dataset = 'day_ahead_prices' AND column_label = '0' AND cell_value IS NOT NULL
    GROUP BY ALL
),
outputs AS (
    SELECT area, hour, regexp_extract(column_label, 'Solar|Wind \w+') AS kind, avg(cell_value) AS mwh FROM cells
    WHERE dataset = 'generation' AND cell_value IS NOT NULL AND kind IN ('Solar', 'Wind Onshore', 'Wind Offshore')
      AND column_label IN (kind, '(''' || kind || ''', ''Actual Aggregated'')')
    GROUP BY ALL
),
priced AS (
    SELECT *, date_trunc('month', hour)::DATE AS month_start,
           avg(price) OVER (PARTITION BY area, date_trunc('month', hour)) AS base_price
    FROM prices
)
SELECT area, month_start, lower(replace(kind, ' ', '_')) AS production_type, sum(mwh) AS energy_mwh,
       sum(mwh * price) / nullif(sum(mwh), 0) AS capture_price, any_value(base_price) AS base_price,
       sum(mwh * price) / nullif(sum(mwh), 0) / nullif(any_value(base_price), 0) AS value_factor
FROM outputs JOIN priced USING (area, hour)
GROUP BY area, month_start, kind
