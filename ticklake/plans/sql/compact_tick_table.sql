SELECT event_time, symbol, price, volume, source, timestamp FROM price_ticks ORDER BY timestamp NULLS LAST
