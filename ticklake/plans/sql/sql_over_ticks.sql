SELECT symbol, count(*) AS n_ticks, count(price) AS n_prices, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM price_ticks
GROUP BY symbol
