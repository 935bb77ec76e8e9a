SELECT symbol,
       count(price) FILTER (WHERE NOT isnan(price)) AS n_prices,
       avg(price) FILTER (WHERE NOT isnan(price)) AS avg_price
FROM price_ticks
WHERE symbol IS NOT NULL
GROUP BY symbol
