SELECT question_id, question,
       CASE WHEN question IS NOT NULL
            THEN 'Analyze these prices: ' || (SELECT context FROM ({recent_context})) || '. User Question: ' || question END AS prompt
FROM analyst_questions
