SELECT timestamp, strftime(timezone('UTC', timestamp), '%H:%M:%S') AS clock, symbol, price, sma
FROM ({market_dashboard})
