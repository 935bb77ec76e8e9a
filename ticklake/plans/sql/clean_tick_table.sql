SELECT DISTINCT upper(trim(symbol, E' \t\r\n')) AS symbol, {parse_ts} AS timestamp, price, volume, source
FROM (SELECT * RENAME (timestamp AS stored), event_time AS et FROM price_ticks)
WHERE {parse_ts} IS NOT NULL AND trim(symbol, E' \t\r\n') <> '' AND isfinite(price) AND price > 0
