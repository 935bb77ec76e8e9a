WITH named AS (
  SELECT DISTINCT question_id, asked_at, coin_id, symbol
  FROM analyst_questions, (SELECT coin_id, symbol, unnest([lower(display_name), lower(symbol)]) AS name FROM coins)
  WHERE name <> '' AND CASE WHEN contains(lower(question), name) THEN regexp_matches(lower(question), '(^|[^\p{L}\p{Nd}-])' || regexp_escape(name) || '($|[^\p{L}\p{Nd}-])') END
), known AS (
  SELECT symbol, timestamp, max(price) AS price FROM price_ticks
  WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price) GROUP BY ALL
), moves AS (
  SELECT question_id, coin_id, a.price AS price_asked, b.price AS price_before
  FROM named ASOF LEFT JOIN known a ON named.symbol = a.symbol AND asked_at >= a.timestamp
  ASOF LEFT JOIN known b ON named.symbol = b.symbol AND asked_at - INTERVAL 24 HOURS >= b.timestamp
)
SELECT *, price_asked / nullif(price_before, 0) - 1 AS change FROM moves
