-- One operator's flow and allocation side by side. (DuckDB)
WITH readings AS (
    SELECT * FROM gas_flows
    QUALIFY row_number() OVER (
        PARTITION BY indicator_name, operatorkey, pointkey, directionkey, periodfrom ORDER BY lastupdate DESC
    ) = 1
)
SELECT pointkey, directionkey, periodfrom,
       max(flow_value) FILTER (indicator_name = 'Physical Flow') AS physical,
       max(flow_value) FILTER (indicator_name = 'Allocation') AS allocation
FROM readings
WHERE operatorkey = 'DE-NET-00000000'
  AND indicator_name IN ('Physical Flow', 'Allocation')
  AND periodfrom BETWEEN '2024-03-25' AND '2024-04-02'
GROUP BY ALL
