WITH latest AS (
  SELECT symbol, arg_max(price, timestamp) AS price
  FROM ({recent_retimed})
  WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
  GROUP BY symbol
)
SELECT c.watch_slot, c.symbol, coalesce(l.price, 0.0) AS price,
       '$' || format('{:,.2f}', coalesce(l.price, 0.0)) AS label
FROM coins c LEFT JOIN latest l ON c.symbol = l.symbol
WHERE c.watch_slot IS NOT NULL
