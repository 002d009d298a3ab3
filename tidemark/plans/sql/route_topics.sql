-- Snapshot events of both source tables with their topic names.
SELECT 'cdc.public.search_by_jobid' AS topic, job_id AS row_key
FROM posting_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM posting_snapshots)
UNION ALL
SELECT 'cdc.public.tracking_events', uuid FROM tracking_store
