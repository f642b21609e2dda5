-- Bids with the table, time and corridor of their auction. (DuckDB)
WITH dated AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(auction_date, '\d{4}-\d\d-\d\d(-\d\d:\d\d:\d\d| \d\d:\d\d:\d\d(\.\d+)?)?')
                THEN try_cast(trim(auction_date[:10] || ' ' || auction_date[12:]) AS TIMESTAMP) END AS auction_time
    FROM auctions
)
SELECT 'bids_' || translate(lower(horizon), '- ', '__') AS table_name, auction_id, auction_time, corridor,
       producthour, quantity, price, awardedquantity, resoldquantity, productminutesdelivered
FROM auction_bids JOIN dated USING (auction_id)
WHERE auction_time IS NOT NULL
  AND lower(horizon) <> 'intraday'
  AND (lower(horizon) <> 'weekly' OR auction_time >= '2023-01-01')
