-- The points of each gas operator with their latest label, directions and covered times. (DuckDB)
SELECT operatorkey, pointkey,
       last(pointlabel ORDER BY lastupdate, pointlabel) FILTER (pointlabel <> '') AS pointlabel,
       bool_or(directionkey = 'entry') AS has_entry, bool_or(directionkey = 'exit') AS has_exit,
       min(periodfrom) AS first_period, max(periodfrom) AS last_period
FROM gas_flows
GROUP BY operatorkey, pointkey
