-- Every export row accepted or rejected for a NULL job id.
SELECT row_no, job_id, job_id IS NOT NULL AS accepted, CASE WHEN job_id IS NULL THEN 'null_job_id' END AS reason
FROM (SELECT row_no, CASE WHEN job_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN job_id END AS job_id FROM posting_export)
