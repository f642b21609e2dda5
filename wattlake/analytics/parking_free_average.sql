SELECT parking_id, date_trunc('hour', read_at) AS bucket_start, avg(free_spaces) AS mean_free,
    count(free_spaces) AS n_values
FROM parking_counts
WHERE read_at IS NOT NULL
GROUP BY ALL
