-- Daily entries and exits of each gas operator, and its running surplus. (DuckDB)
WITH flows AS (
    SELECT * FROM gas_flows WHERE indicator_name = 'Physical Flow'
    QUALIFY row_number() OVER (
        PARTITION BY operatorkey, pointkey, directionkey, periodfrom ORDER BY lastupdate DESC
    ) = 1
),
days AS (
    SELECT operatorkey, periodfrom::DATE AS day,
           coalesce(sum(flow_value) FILTER (directionkey = 'entry'), 0) AS entry_kwh,
           coalesce(sum(flow_value) FILTER (directionkey = 'exit'), 0) AS exit_kwh
    FROM flows
    GROUP BY ALL
)
SELECT *, sum(entry_kwh - exit_kwh) OVER (PARTITION BY operatorkey ORDER BY day) AS surplus_so_far_kwh FROM days
