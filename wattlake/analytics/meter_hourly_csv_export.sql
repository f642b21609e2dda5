-- Total household consumption per hour of a year, empty hours included. (DuckDB)
WITH meters AS (
    SELECT lclid, stdortou AS tariff, read_at,
           CASE WHEN regexp_full_match(kwh_hh, ' *-?\d+(\.\d+)? *') THEN trim(kwh_hh)::DOUBLE END AS energy_kwh
    FROM meter_readings
    WHERE read_at IS NOT NULL
),
totals AS (
    SELECT date_trunc('hour', read_at) AS hour_start, sum(energy_kwh) AS total
    FROM meters
    WHERE read_at BETWEEN '2012-01-01' AND '2013-01-01'
    GROUP BY read_at
),
hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM totals)
SELECT hour_start, avg(total) AS mean_total_kwh
FROM hours LEFT JOIN totals USING (hour_start)
GROUP BY hour_start
