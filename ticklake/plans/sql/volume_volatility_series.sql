SELECT timestamp, strftime(timezone('UTC', timestamp), '%H:%M:%S') AS label, symbol, volume, volatility
FROM ({market_dashboard}) ORDER BY timestamp
