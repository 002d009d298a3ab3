-- Daily events, users, clicks and conversions per publisher.
SELECT publisher_id, CAST(event_time AS DATE) AS day, count(*) AS events, count(DISTINCT uid) AS users,
       count(*) FILTER (WHERE k = 'click') AS clicks, count(*) FILTER (WHERE k = 'conversion') AS conversions
FROM (SELECT publisher_id, uid, lower(regexp_replace(custom_track, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k, CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(ts, 1, 4) >= '0001' THEN CAST(try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS event_time FROM tracking_store)
WHERE event_time IS NOT NULL GROUP BY ALL
