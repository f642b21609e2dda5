-- The answer to the default request: the twenty highest loads of a month. (DuckDB)
SELECT row_number() OVER (ORDER BY max(cell_value) DESC, area, ts)::INT AS position,
       area, ts, sum(cell_value) AS total, max(cell_value) AS peak, count(*) AS n_rows
FROM power_series
WHERE dataset IN ('load', 'load_forecast') AND ts BETWEEN '2024-03-15' AND '2024-04-15' AND cell_value <> 0
GROUP BY area, ts
QUALIFY position <= 20
