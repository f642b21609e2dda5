-- Every directed border at every time of the common axis. (DuckDB)
WITH cells AS (
    SELECT * FROM power_series
    QUALIFY row_number() OVER (PARTITION BY area, dataset, column_label, ts ORDER BY fetched_at DESC) = 1
),
flows AS (SELECT * FROM cells WHERE dataset = 'crossborder_flows'),
aligned AS (
    SELECT area, column_label, unnest((SELECT list(DISTINCT ts) FROM flows)) AS ts
    FROM (SELECT DISTINCT area, column_label FROM flows)
)
SELECT ts, area AS from_area, column_label AS to_area, lower(area || '-' || column_label) AS pair,
       cell_value AS flow_mw
FROM aligned LEFT JOIN flows USING (area, column_label, ts)
