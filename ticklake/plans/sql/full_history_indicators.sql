WITH t AS ({clean_ticks}),
w AS (
  SELECT *,
    CASE WHEN count(p) OVER f = 5 THEN avg(p) OVER f END AS sma,
    lag(p) OVER o AS prev
  FROM t
  WINDOW o AS (PARTITION BY symbol ORDER BY timestamp, price NULLS FIRST, volume NULLS FIRST, event_time NULLS FIRST, source NULLS FIRST),
         f AS (o ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
r AS (SELECT *, CASE WHEN prev <> 0 THEN p / prev - 1 END AS ret FROM w)
SELECT event_time, symbol, price, volume, source, timestamp, sma, ret,
  CASE WHEN count(ret) OVER f = 5 THEN stddev_samp(ret) OVER f END AS volatility
FROM r
WINDOW f AS (PARTITION BY symbol ORDER BY timestamp, price NULLS FIRST, volume NULLS FIRST, event_time NULLS FIRST, source NULLS FIRST
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
