WITH m AS (
  SELECT symbol, avg(price) FILTER (WHERE NOT isnan(price)) AS v
  FROM ({recent})
  WHERE symbol IS NOT NULL
  GROUP BY symbol
  HAVING count(price) FILTER (WHERE NOT isnan(price)) > 0
)
SELECT coalesce(string_agg(symbol || ' ' || ({fixed2}), chr(10) ORDER BY symbol), '') AS context FROM m
