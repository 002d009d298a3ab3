-- Every change-log record, as delivered by a stream from the earliest offset.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM change_log
