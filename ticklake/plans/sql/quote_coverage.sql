WITH once AS (
  SELECT response_id, any_value(fetched_at) AS fetched_at, any_value(requested_ids) AS requested_ids, any_value(body) AS body
  FROM quote_responses GROUP BY response_id
), asked AS (
  SELECT DISTINCT response_id, unnest(string_split(requested_ids, ',')) AS coin_id FROM once
), kept AS (
  SELECT DISTINCT response_id, coin_id FROM ({judged_quotes}) WHERE reason IS NULL
), quoted AS (
  SELECT response_id, coin_id, json_extract(body, '/' || coin_id || '/last_updated_at') AS updated, fetched_at
  FROM kept JOIN once USING (response_id)
)
SELECT coin_id, count(*) AS n_requested, count(q.response_id) AS n_quoted,
  avg(CASE WHEN json_type(updated) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN epoch_us(fetched_at) / 1e6 - CAST(updated AS DOUBLE) END) AS mean_age_s
FROM asked LEFT JOIN quoted q USING (response_id, coin_id)
WHERE coin_id <> '' GROUP BY coin_id
