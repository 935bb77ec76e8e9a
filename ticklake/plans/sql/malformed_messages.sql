SELECT partition, "offset", broker_ts AS timestamp, raw
FROM ({decoded_messages})
WHERE event_time IS NULL AND symbol IS NULL AND price IS NULL AND volume IS NULL AND source IS NULL
