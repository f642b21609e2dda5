-- Each reading after the merge, and what the merge did to it. (DuckDB)
SELECT indicator_name, operatorkey, pointkey, directionkey, periodfrom,
       last(flow_value ORDER BY lastupdate) AS flow_value,
       last(flowstatus ORDER BY lastupdate) AS flowstatus,
       max(lastupdate) AS lastupdate,
       CASE WHEN bool_and(known) THEN 'kept' WHEN bool_or(known) THEN 'updated' ELSE 'inserted' END AS action,
       CASE WHEN NOT bool_and(known) THEN last(flow_value ORDER BY lastupdate) FILTER (known) END AS previous_value
FROM (SELECT *, lastupdate < '2024-04-02' AS known FROM gas_flows)
GROUP BY indicator_name, operatorkey, pointkey, directionkey, periodfrom
