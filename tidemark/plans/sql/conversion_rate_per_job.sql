-- Clicks, conversions and their ratio per posting.
SELECT job_id, count(*) FILTER (WHERE k = 'click') AS clicks, count(*) FILTER (WHERE k = 'conversion') AS conversions,
       CASE WHEN count(*) FILTER (WHERE k = 'click') > 0
            THEN CAST(count(*) FILTER (WHERE k = 'conversion') AS DOUBLE) / count(*) FILTER (WHERE k = 'click') END AS rate
FROM (SELECT job_id, lower(regexp_replace(custom_track, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k FROM tracking_store)
WHERE job_id IS NOT NULL AND k IN ('click', 'conversion') GROUP BY job_id
