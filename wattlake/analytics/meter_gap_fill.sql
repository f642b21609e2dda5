-- Each household on a gapless hourly axis with filled gaps. (DuckDB)
WITH meters AS (
    SELECT lclid, stdortou AS tariff, read_at,
           CASE WHEN regexp_full_match(kwh_hh, ' *-?\d+(\.\d+)? *') THEN trim(kwh_hh)::DOUBLE END AS energy_kwh
    FROM meter_readings
    WHERE read_at IS NOT NULL
),
means AS (
    SELECT lclid, date_trunc('hour', read_at) AS hour_start, avg(energy_kwh) AS mean_kwh FROM meters GROUP BY ALL
),
hours AS (
    SELECT lclid, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM means GROUP BY lclid
),
filled AS (
    SELECT lclid, hour_start, mean_kwh,
           last_value(mean_kwh IGNORE NULLS) OVER (PARTITION BY lclid ORDER BY hour_start) AS forward_kwh,
           last_value(mean_kwh IGNORE NULLS) OVER (PARTITION BY lclid ORDER BY hour_start DESC) AS backward_kwh
    FROM hours LEFT JOIN means USING (lclid, hour_start)
)
SELECT *, coalesce(backward_kwh, forward_kwh) AS filled_kwh FROM filled
