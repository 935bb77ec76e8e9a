SELECT *, CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END AS p
FROM price_ticks
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
