-- Summed flow and mean allocation per day, point and direction. (DuckDB)
WITH readings AS (
    SELECT * FROM gas_flows
    QUALIFY row_number() OVER (
        PARTITION BY indicator_name, operatorkey, pointkey, directionkey, periodfrom ORDER BY lastupdate DESC
    ) = 1
)
SELECT periodfrom::DATE AS day, pointlabel, 'phys_' || directionkey AS metric, sum(flow_value) AS value
FROM readings WHERE indicator_name = 'Physical Flow' AND pointlabel IS NOT NULL GROUP BY ALL
UNION ALL
SELECT periodfrom::DATE, pointlabel, 'alloc_' || directionkey, avg(flow_value)
FROM readings WHERE indicator_name = 'Allocation' AND pointlabel IS NOT NULL GROUP BY ALL
