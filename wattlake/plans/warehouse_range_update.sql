WITH runs(run_no, begins, ends) AS (
    VALUES (1, TIMESTAMP '2024-03-31 12:00:00', TIMESTAMP '2024-04-01'), (2, '2022-01-01', '2024-04-01'),
        (3, '2022-01-01', '2024-05-01'), (4, '2022-01-01', '2024-05-01')
), series AS (
    SELECT 'gas' AS dataset, periodfrom AS time, flow_value AS value
    FROM gas_flows
    WHERE indicator_name IN ('Physical Flow', 'Allocation', 'Firm Technical')
    QUALIFY row_number() OVER (
        PARTITION BY indicator_name, operatorkey, pointkey, directionkey, periodfrom ORDER BY lastupdate DESC) = 1
    UNION ALL
    SELECT 'power', ts, if(contains(column_label, 'Actual Consumption'), -cell_value, cell_value)
    FROM power_series
    QUALIFY row_number() OVER (PARTITION BY area, dataset, column_label, ts ORDER BY fetched_at DESC) = 1
), grid AS (
    SELECT DISTINCT valid_time AS time, latitude, longitude, ssr
    FROM weather_grid
    WHERE u10 + v10 + t2m + ssr + tp IS NOT NULL
), stored AS (
    SELECT run_no, dataset, time, value FROM runs JOIN series ON time >= begins AND time < ends
    UNION ALL
    SELECT run_no, 'weather', time, if(hour(time) = 0, 0,
        greatest(ssr - lag(ssr) OVER (PARTITION BY run_no, latitude, longitude ORDER BY time), 0))
    FROM runs JOIN grid ON time >= begins AND time < ends
    UNION ALL
    SELECT run_no, unnest(['gas', 'power', 'weather']), NULL, 0 FROM runs
)
SELECT run_no, dataset, count(DISTINCT time) AS n_times, min(time) AS first_ts, max(time) AS last_ts,
    sum(value) AS value_sum
FROM stored
GROUP BY ALL
