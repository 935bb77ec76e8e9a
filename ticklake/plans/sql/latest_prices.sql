SELECT symbol, max(timestamp) AS timestamp, arg_max(price, timestamp) AS price
FROM price_ticks
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
GROUP BY symbol
