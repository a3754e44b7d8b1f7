-- The whole stored topic (no offset bounds).
SELECT "key", "value", topic, "partition", "offset", "timestamp", timestampType FROM tick_messages
