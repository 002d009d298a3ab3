-- The ten largest minor categories, ranked.
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, minor_category ASC NULLS LAST) AS INTEGER) AS rank,
       minor_category, job_count
FROM (SELECT minor_category, count(*) AS job_count FROM served_jobs GROUP BY minor_category)
ORDER BY rank LIMIT 10
