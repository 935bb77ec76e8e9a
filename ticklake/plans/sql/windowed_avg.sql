SELECT to_timestamp(floor(epoch_us(timestamp) / 30000000) * 30) AS window_start,
       to_timestamp(floor(epoch_us(timestamp) / 30000000) * 30 + 30) AS window_end,
       symbol, avg(price) AS avg_price
FROM price_ticks
WHERE timestamp IS NOT NULL
GROUP BY ALL
