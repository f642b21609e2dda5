-- The missing days of each gas series in monthly chunks of eight. (DuckDB)
WITH expected AS (
    SELECT indicator_name, operatorkey, pointkey, directionkey,
           unnest(generate_series(
               min(periodfrom)::DATE, (SELECT max(periodfrom)::DATE FROM gas_flows), INTERVAL 1 DAY
           ))::DATE AS day
    FROM gas_flows
    GROUP BY indicator_name, operatorkey, pointkey, directionkey
),
missing AS (
    SELECT * FROM expected
    EXCEPT
    SELECT indicator_name, operatorkey, pointkey, directionkey, periodfrom::DATE
    FROM gas_flows WHERE flow_value IS NOT NULL
),
numbered AS (
    SELECT *, date_trunc('month', day)::DATE AS month_start, row_number() OVER (
        PARTITION BY indicator_name, operatorkey, pointkey, directionkey, date_trunc('month', day) ORDER BY day
    ) AS day_no
    FROM missing
)
SELECT indicator_name, operatorkey, pointkey, directionkey, month_start, ((day_no + 7) // 8)::INT AS chunk_no,
       min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days
FROM numbered
GROUP BY ALL
