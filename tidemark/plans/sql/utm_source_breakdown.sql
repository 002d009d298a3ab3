-- Events and distinct users per marketing source and medium.
SELECT utm_source, utm_medium, count(*) AS events, count(DISTINCT uid) AS users,
       count(*) FILTER (WHERE lower(regexp_replace(custom_track, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'click') AS clicks
FROM tracking_store GROUP BY utm_source, utm_medium
