-- The last known value of every gas series. (DuckDB)
SELECT indicator_name, operatorkey, pointkey, directionkey, periodfrom, lastupdate, flow_value
FROM gas_flows
WHERE flow_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY indicator_name, operatorkey, pointkey, directionkey ORDER BY periodfrom DESC, lastupdate DESC
) = 1
