-- Served postings per minor category, largest first.
SELECT minor_category, count(*) AS job_count FROM served_jobs
GROUP BY minor_category ORDER BY job_count DESC, minor_category ASC NULLS LAST
