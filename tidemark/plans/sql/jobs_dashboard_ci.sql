-- Served postings per minor category ignoring case and accents.
SELECT lower(strip_accents(minor_category)) AS category_folded, min(minor_category) AS minor_category, count(*) AS job_count
FROM served_jobs GROUP BY 1 ORDER BY job_count DESC, category_folded ASC NULLS LAST
