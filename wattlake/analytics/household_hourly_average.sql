-- Mean consumption of standard-tariff households per hour of 2012. (DuckDB)
WITH meters AS (
    SELECT lclid, stdortou AS tariff, read_at,
           CASE WHEN regexp_full_match(kwh_hh, ' *-?\d+(\.\d+)? *') THEN trim(kwh_hh)::DOUBLE END AS energy_kwh
    FROM meter_readings
    WHERE read_at IS NOT NULL
)
SELECT date_trunc('hour', read_at) AS hour_start, avg(energy_kwh) AS average_kwh, count(energy_kwh) AS n_values
FROM meters
WHERE year(read_at) = 2012 AND tariff = 'Std'
GROUP BY ALL
