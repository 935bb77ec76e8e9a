WITH r AS (
  SELECT row_number() OVER () AS rid, response_id, fetched_at, http_status, body,
    CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_body'
         WHEN json_type(body) <> 'OBJECT' THEN 'bad_body'
         WHEN len(json_keys(body)) = 0 THEN 'empty_body' END AS r_reason
  FROM quote_responses
), k AS (
  SELECT rid, response_id, fetched_at, body, json_keys(body) AS keys FROM r WHERE r_reason IS NULL
), e AS (
  SELECT rid, response_id, fetched_at, i - 1 AS pos, keys[i] AS coin_id,
         json_extract(body, '/' || keys[i]) AS entry
  FROM k, range(1, len(keys) + 1) AS t(i)
), typed AS (
  SELECT *, json_type(entry) AS et, json_type(entry, '$.usd') AS ut, json_extract_string(entry, '$.usd') AS us,
         json_type(entry, '$.usd_24h_vol') AS vt, json_extract_string(entry, '$.usd_24h_vol') AS vs
  FROM e
), num AS (
  SELECT *,
    CASE WHEN (ut IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR ut = 'VARCHAR')
              AND regexp_matches(us, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN CAST(trim(us) AS DOUBLE) END AS price_v,
    CASE WHEN (vt IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR vt = 'VARCHAR')
              AND regexp_matches(vs, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN CAST(trim(vs) AS DOUBLE) END AS vol_v
  FROM typed
)
SELECT rid, response_id, fetched_at, pos, coin_id,
  CASE WHEN et IS DISTINCT FROM 'OBJECT' THEN 'not_object'
       WHEN ut IS NULL OR ut = 'NULL' THEN 'missing_price'
       WHEN price_v IS NULL THEN 'bad_price'
       WHEN vt IS NOT NULL AND vol_v IS NULL THEN 'bad_volume' END AS reason,
  price_v AS price, coalesce(vol_v, 0.0) AS volume,
  strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') AS event_time
FROM num
