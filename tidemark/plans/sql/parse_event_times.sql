-- Event time of every tracking row, unparseable text as NULL.
SELECT uuid, CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(ts, 1, 4) >= '0001' THEN CAST(try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS event_time FROM tracking_store
