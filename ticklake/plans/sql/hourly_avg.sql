SELECT to_timestamp(floor(epoch_us(timestamp) / 3600000000) * 3600) AS window_start,
       to_timestamp(floor(epoch_us(timestamp) / 3600000000) * 3600 + 3600) AS window_end,
       symbol, avg(price) AS avg_price
FROM price_ticks
WHERE timestamp IS NOT NULL
GROUP BY ALL
