-- Change events per posting by operation (decoded versions plus deletes).
WITH rec AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS v
  FROM change_log WHERE topic = 'cdc.public.search_by_jobid'),
obj AS (SELECT * FROM rec WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.payload') = 'OBJECT'),
versions AS (
  SELECT "partition", "offset", json_extract_string(v, '$.payload.op') AS op,
         TRY_CAST(json_extract_string(v, '$.payload.ts_ms') AS BIGINT) AS ts_ms, false AS is_delete,
         json_extract_string(v, '$.payload.after.job_id') AS job_id,
         json_extract_string(v, '$.payload.after.company_name') AS company_name,
         json_extract_string(v, '$.payload.after.title') AS title,
         json_extract_string(v, '$.payload.after.city_name') AS city_name,
         json_extract_string(v, '$.payload.after.state') AS state,
         json_extract_string(v, '$.payload.after.major_category') AS major_category,
         json_extract_string(v, '$.payload.after.minor_category') AS minor_category,
         CASE WHEN regexp_full_match(trim(json_extract_string(v, '$.payload.after.pay_from'), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(v, '$.payload.after.pay_from'), ' ') AS FLOAT) END AS pay_from,
         CASE WHEN regexp_full_match(trim(json_extract_string(v, '$.payload.after.pay_to'), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(v, '$.payload.after.pay_to'), ' ') AS FLOAT) END AS pay_to,
         json_extract_string(v, '$.payload.after.pay_type') AS pay_type,
         json_extract_string(v, '$.payload.after.work_schedule') AS work_schedule
  FROM obj WHERE json_type(v, '$.payload.after') = 'OBJECT' AND json_extract_string(v, '$.payload.after.job_id') IS NOT NULL),
deletes AS (
  SELECT "partition", "offset", 'd' AS op, TRY_CAST(json_extract_string(v, '$.payload.ts_ms') AS BIGINT) AS ts_ms, true AS is_delete,
         json_extract_string(v, '$.payload.before.job_id') AS job_id,
         NULL AS company_name, NULL AS title, NULL AS city_name, NULL AS state, NULL AS major_category, NULL AS minor_category,
         CAST(NULL AS FLOAT) AS pay_from, CAST(NULL AS FLOAT) AS pay_to, NULL AS pay_type, NULL AS work_schedule
  FROM obj WHERE json_extract_string(v, '$.payload.op') = 'd' AND json_type(v, '$.payload.before') = 'OBJECT'
    AND json_extract_string(v, '$.payload.before.job_id') IS NOT NULL
    AND NOT coalesce(json_type(v, '$.payload.after') = 'OBJECT' AND json_extract_string(v, '$.payload.after.job_id') IS NOT NULL, false)),
events AS (SELECT * FROM versions UNION ALL SELECT * FROM deletes)
SELECT job_id, count(*) AS events, count(*) FILTER (WHERE op = 'r') AS r, count(*) FILTER (WHERE op = 'c') AS c,
       count(*) FILTER (WHERE op = 'u') AS u, count(*) FILTER (WHERE op = 'd') AS d
FROM events GROUP BY job_id
