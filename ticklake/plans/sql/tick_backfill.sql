SELECT event_time, symbol, price, volume, source, timestamp FROM ({decoded_messages})
