WITH cells AS (
    SELECT area, ts, cell_value AS price
    FROM power_series
    WHERE dataset = 'day_ahead_prices'
    QUALIFY row_number() OVER (PARTITION BY area, column_label, ts ORDER BY fetched_at DESC) = 1
), prices AS (
    SELECT area, price, coalesce(time_zone, 'Europe/Berlin') AS zone, timezone(zone, timezone('UTC', ts)) AS clock
    FROM cells LEFT JOIN master_data ON kind = 'area' AND code = area
    WHERE price IS NOT NULL
), days AS (
    SELECT area, clock::DATE AS delivery_day, zone, count(*) AS n_prices, avg(price) AS base_price,
        avg(price) FILTER (hour(clock) BETWEEN 8 AND 19) AS peak_price,
        avg(price) FILTER (hour(clock) NOT BETWEEN 8 AND 19) AS offpeak_price
    FROM prices
    GROUP BY ALL
)
SELECT area, delivery_day, zone AS time_zone,
    ((epoch(timezone(zone, (delivery_day + 1)::TIMESTAMP)) - epoch(timezone(zone, delivery_day::TIMESTAMP))) / 3600)::INT
        AS day_hours,
    n_prices, base_price, peak_price, offpeak_price
FROM days
