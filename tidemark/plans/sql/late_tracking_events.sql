-- Rows more than an hour behind the event time seen among earlier loads.
WITH ev AS (SELECT uuid, updated_at, CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(ts, 1, 4) >= '0001' THEN CAST(try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS event_time FROM tracking_store),
ok AS (SELECT * FROM ev WHERE event_time IS NOT NULL),
per_load AS (SELECT updated_at, max(event_time) AS m FROM ok GROUP BY updated_at),
seen AS (SELECT updated_at, max(m) OVER (ORDER BY updated_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max FROM per_load)
SELECT ok.uuid, ok.event_time, CAST(date_diff('second', ok.event_time, seen.seen_max) AS BIGINT) AS lateness_seconds
FROM ok JOIN seen USING (updated_at)
WHERE date_diff('second', ok.event_time, seen.seen_max) > 3600
