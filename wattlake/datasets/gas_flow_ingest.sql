-- The latest version of each reading of the three stored indicators. (DuckDB)
WITH readings AS (
    SELECT * FROM gas_flows
    QUALIFY row_number() OVER (
        PARTITION BY indicator_name, operatorkey, pointkey, directionkey, periodfrom ORDER BY lastupdate DESC
    ) = 1
)
SELECT replace(lower(indicator_name), ' ', '_') AS table_name, operatorkey, pointkey, directionkey,
       periodfrom, periodto, nullif(operatorlabel, '') AS operatorlabel, nullif(pointlabel, '') AS pointlabel,
       flow_value, nullif(flowstatus, '') AS flowstatus, nullif(itemremarks, '') AS itemremarks, lastupdate
FROM readings
WHERE indicator_name IN ('Physical Flow', 'Allocation', 'Firm Technical')
