-- Load less wind and solar output per area and day. (DuckDB)
WITH cells AS (
    SELECT *, date_trunc('hour', ts) AS hour FROM power_series
    QUALIFY row_number() OVER (PARTITION BY area, dataset, column_label, ts ORDER BY fetched_at DESC) = 1
),
outputs AS (
    SELECT area, hour, regexp_extract(column_label, 'Solar|Wind \w+') AS kind, avg(cell_value) AS mwh FROM cells
    WHERE dataset = 'generation' AND cell_value IS NOT NULL AND kind IN ('Solar', 'Wind Onshore', 'Wind Offshore')
      AND column_label IN (kind, '(''' || kind || ''', ''Actual Aggregated'')')
    GROUP BY ALL
),
loads AS (
    SELECT area, hour, avg(cell_value) AS demand FROM cells
    WHERE dataset = 'load' AND column_label = 'Actual Load' AND cell_value IS NOT NULL
    GROUP BY ALL
),
residuals AS (
    SELECT area, hour, hour::DATE AS day, any_value(demand) - coalesce(sum(mwh), 0) AS mw
    FROM loads LEFT JOIN outputs USING (area, hour)
    GROUP BY area, hour
)
SELECT own.area, own.day, count(*) AS n_hours, avg(own.mw) AS mean_mw, min(own.mw) AS lowest_mw,
       max(own.mw) AS highest_mw, max(own.mw - earlier.mw) AS steepest_rise_mw
FROM residuals AS own
LEFT JOIN residuals AS earlier
    ON earlier.area = own.area AND earlier.day = own.day AND earlier.hour + INTERVAL 1 HOUR = own.hour
GROUP BY own.area, own.day
