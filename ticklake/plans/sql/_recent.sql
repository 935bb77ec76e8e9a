SELECT * FROM price_ticks ORDER BY timestamp DESC NULLS LAST LIMIT 200
