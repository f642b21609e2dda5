-- Distinct daily and monthly bids, and those with resold capacity. (DuckDB)
SELECT count(*) AS distinct_bids, count(*) FILTER (resoldquantity <> 0) AS resold_bids
FROM (SELECT DISTINCT * FROM auction_bids)
WHERE auction_id IN (SELECT auction_id FROM auctions WHERE lower(horizon) IN ('daily', 'monthly'))
