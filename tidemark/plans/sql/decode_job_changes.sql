-- Decoded rows of the cdc.public.search_by_jobid records, once per partition and offset.
WITH rec AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS v
  FROM change_log WHERE topic = 'cdc.public.search_by_jobid'),
ok AS (
  SELECT * FROM rec
  WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.payload') = 'OBJECT'
    AND json_type(v, '$.payload.after') = 'OBJECT')
SELECT "partition", "offset", json_extract_string(v, '$.payload.op') AS op, json_extract_string(v, '$.payload.after.job_id') AS job_id, json_extract_string(v, '$.payload.after.company_name') AS company_name, json_extract_string(v, '$.payload.after.title') AS title, json_extract_string(v, '$.payload.after.city_name') AS city_name, json_extract_string(v, '$.payload.after.state') AS state, json_extract_string(v, '$.payload.after.major_category') AS major_category, json_extract_string(v, '$.payload.after.minor_category') AS minor_category, CASE WHEN regexp_full_match(trim(json_extract_string(v, '$.payload.after.pay_from'), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(v, '$.payload.after.pay_from'), ' ') AS FLOAT) END AS pay_from, CASE WHEN regexp_full_match(trim(json_extract_string(v, '$.payload.after.pay_to'), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(v, '$.payload.after.pay_to'), ' ') AS FLOAT) END AS pay_to, json_extract_string(v, '$.payload.after.pay_type') AS pay_type, json_extract_string(v, '$.payload.after.work_schedule') AS work_schedule
FROM ok WHERE json_extract_string(v, '$.payload.after.job_id') IS NOT NULL
