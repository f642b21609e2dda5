-- Errors of the load forecast per area and day. (DuckDB)
WITH cells AS (
    SELECT * FROM power_series
    QUALIFY row_number() OVER (PARTITION BY area, dataset, column_label, ts ORDER BY fetched_at DESC) = 1
),
errors AS (
    SELECT area, ts, forecast.cell_value - actual.cell_value AS miss
    FROM cells AS actual JOIN cells AS forecast USING (area, ts)
    WHERE actual.dataset = 'load' AND actual.column_label = 'Actual Load'
      AND forecast.dataset = 'load_forecast' AND forecast.column_label = 'Forecasted Load'
)
SELECT area, ts::DATE AS day, count(*) AS n_pairs,
       avg(miss) AS bias_mw, avg(abs(miss)) AS mae_mw, sqrt(avg(miss * miss)) AS rmse_mw
FROM errors
WHERE miss IS NOT NULL
GROUP BY ALL
