-- What the indicator tables hold per day once every row has arrived. (DuckDB)
SELECT replace(lower(indicator_name), ' ', '_') AS table_name, periodfrom::DATE AS day,
       count(*) AS n_rows, sum(flow_value) AS total_value, max(lastupdate) AS last_update
FROM gas_flows
WHERE indicator_name IN ('Physical Flow', 'Allocation', 'Firm Technical')
GROUP BY ALL
