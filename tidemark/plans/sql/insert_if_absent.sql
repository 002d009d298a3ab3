-- Per job id new to the latest snapshot, the earliest export row.
WITH incoming AS (SELECT row_no, CASE WHEN job_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN job_id END AS job_id FROM posting_export)
SELECT job_id, min(row_no) AS row_no FROM incoming
WHERE job_id IS NOT NULL
  AND job_id NOT IN (SELECT job_id FROM posting_snapshots
                     WHERE snapshot_at = (SELECT max(snapshot_at) FROM posting_snapshots) AND job_id IS NOT NULL)
GROUP BY job_id
