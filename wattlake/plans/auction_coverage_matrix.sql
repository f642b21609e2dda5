-- The loaded range of every corridor under every horizon. (DuckDB)
WITH dated AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(auction_date, '\d{4}-\d\d-\d\d(-\d\d:\d\d:\d\d| \d\d:\d\d:\d\d(\.\d+)?)?')
                THEN try_cast(trim(auction_date[:10] || ' ' || auction_date[12:]) AS TIMESTAMP) END AS auction_time
    FROM auctions
),
kept AS (SELECT * FROM dated WHERE corridor IS NOT NULL AND lower(horizon) <> 'intraday'),
matrix AS (
    SELECT corridor, unnest((SELECT list(DISTINCT horizon) FROM kept)) AS horizon
    FROM (SELECT DISTINCT corridor FROM kept)
)
SELECT corridor, horizon, count(auction_id) AS n_auctions,
       min(auction_time) AS first_time, max(auction_time) AS last_time
FROM matrix LEFT JOIN kept USING (corridor, horizon)
GROUP BY ALL
