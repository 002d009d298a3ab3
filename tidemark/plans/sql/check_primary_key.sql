-- NULL or repeated job ids of the export.
SELECT job_id, count(*) AS row_count
FROM (SELECT CASE WHEN job_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN job_id END AS job_id FROM posting_export)
GROUP BY job_id HAVING job_id IS NULL OR count(*) > 1
