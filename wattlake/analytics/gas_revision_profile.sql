-- Frequency, size and delay of revisions per gas indicator and operator. (DuckDB)
WITH readings AS (
    SELECT indicator_name, operatorkey, pointkey, directionkey, periodfrom,
           count(DISTINCT lastupdate) > 1 AS is_revised,
           abs(last(flow_value ORDER BY lastupdate) - first(flow_value ORDER BY lastupdate)) AS change,
           min(trunc(epoch(lastupdate - periodfrom))) / 3600 AS first_delay,
           max(trunc(epoch(lastupdate - periodfrom))) / 3600 AS last_delay
    FROM gas_flows
    GROUP BY ALL
)
SELECT indicator_name, operatorkey, count(*) AS n_readings, count(*) FILTER (is_revised) AS n_revised,
       avg(change) FILTER (is_revised) AS mean_revision_kwh,
       avg(first_delay) AS mean_hours_to_publish, max(last_delay) AS most_hours_to_settle
FROM readings
GROUP BY ALL
