-- Tracking job ids unknown to the postings source table.
SELECT job_id, count(*) AS events FROM tracking_store
WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM posting_snapshots WHERE job_id IS NOT NULL)
GROUP BY job_id
