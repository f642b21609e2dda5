-- Firm capacity per day and operator label. (DuckDB)
WITH readings AS (
    SELECT * FROM gas_flows
    QUALIFY row_number() OVER (
        PARTITION BY indicator_name, operatorkey, pointkey, directionkey, periodfrom ORDER BY lastupdate DESC
    ) = 1
)
SELECT periodfrom::DATE AS day, operatorlabel, sum(flow_value) AS capacity_kwh, count(*) AS n_readings
FROM readings
WHERE indicator_name = 'Firm Technical'
GROUP BY ALL
