-- Clicks per minor category of the served posting clicked.
SELECT s.minor_category, count(*) AS clicks, count(DISTINCT t.job_id) AS jobs
FROM tracking_store t JOIN served_jobs s ON s.job_id = t.job_id
WHERE lower(regexp_replace(t.custom_track, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'click'
GROUP BY s.minor_category
