-- Served postings no tracking event refers to.
SELECT job_id, minor_category FROM served_jobs
WHERE job_id NOT IN (SELECT job_id FROM tracking_store WHERE job_id IS NOT NULL)
