SELECT event_time, symbol, price, volume, source, {parse_ts} AS timestamp
FROM (SELECT *, event_time AS et FROM ({recent}))
