-- The topic records as stored.
SELECT topic, "partition", "offset", "timestamp", "timestampType", key, value FROM device_messages
