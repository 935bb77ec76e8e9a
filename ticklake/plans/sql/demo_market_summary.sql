WITH tiles AS ({dashboard_tiles}),
s AS (
  SELECT 'The market is showing volatility. ' || coalesce(first(c.display_name), '') || ' is trading around $'
         || format('{:,.0f}', coalesce(first(t.price), 0.0)) || '. Other coins are stable.' AS summary
  FROM coins c LEFT JOIN tiles t ON c.symbol = t.symbol AND t.watch_slot = 1
  WHERE c.watch_slot = 1
)
SELECT q.question_id, (SELECT summary FROM s) AS summary FROM analyst_questions q
