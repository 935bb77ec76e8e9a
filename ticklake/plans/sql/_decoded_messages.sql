WITH d AS (
  SELECT partition, "offset", timestamp AS broker_ts,
         coalesce(try(decode(value)), regexp_replace(CAST(value AS VARCHAR), '\\x[0-9A-F]{2}', chr(65533), 'g')) AS raw
  FROM tick_messages
), j AS (
  SELECT *, CASE WHEN raw IS NOT NULL AND json_valid(raw) THEN (CASE WHEN json_type(raw) = 'OBJECT' THEN raw END) END AS obj
  FROM d
), f AS (
  SELECT partition, "offset", broker_ts, raw,
    json_extract_string(obj, '$.event_time') AS event_time,
    json_extract_string(obj, '$.symbol') AS symbol,
    CASE WHEN json_type(obj, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         THEN CAST(json_extract(obj, '$.price')::VARCHAR AS DOUBLE) END AS price,
    CASE WHEN json_type(obj, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         THEN CAST(json_extract(obj, '$.volume')::VARCHAR AS DOUBLE) END AS volume,
    json_extract_string(obj, '$.source') AS source
  FROM j
)
SELECT *, {parse_ts} AS timestamp FROM (SELECT *, event_time AS et FROM f)
