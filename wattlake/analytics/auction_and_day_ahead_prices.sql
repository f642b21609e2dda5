-- Swiss day-ahead prices and German-Swiss capacity prices per day. (DuckDB)
WITH cells AS (
    SELECT * FROM power_series
    QUALIFY row_number() OVER (PARTITION BY area, dataset, column_label, ts ORDER BY fetched_at DESC) = 1
),
dated AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(auction_date, '\d{4}-\d\d-\d\d(-\d\d:\d\d:\d\d| \d\d:\d\d:\d\d(\.\d+)?)?')
                THEN try_cast(trim(auction_date[:10] || ' ' || auction_date[12:]) AS TIMESTAMP) END AS auction_time
    FROM auctions
)
SELECT 'day_ahead' AS kind, ts::DATE AS day, area AS metric, avg(cell_value) AS mean_price
FROM cells WHERE dataset = 'day_ahead_prices' AND area = 'CH' GROUP BY ALL
UNION ALL
SELECT 'auction', auction_time::DATE, corridor, avg(auctionprice)
FROM dated WHERE contains(corridor, 'DE-CH') AND auction_time IS NOT NULL GROUP BY ALL
