-- Monthly bids by whole days of delivery. (DuckDB)
SELECT trunc(productminutesdelivered / 1440)::BIGINT AS days, count(productminutesdelivered) AS n_bids
FROM auction_bids
WHERE auction_id IN (SELECT auction_id FROM auctions WHERE lower(horizon) = 'monthly')
GROUP BY ALL
