-- Six-hour means of price and load once every row has arrived. (DuckDB)
SELECT dataset, area, time_bucket(INTERVAL 6 HOUR, ts) AS window_start,
       avg(cell_value) AS mean_value, count(cell_value) AS n_values
FROM power_series
WHERE dataset IN ('day_ahead_prices', 'load')
GROUP BY ALL
