-- Health of the change log per topic and partition.
WITH rec AS (
  SELECT topic, "partition", "offset", count(*) AS copies, any_value(value) AS value,
         min("timestamp") AS min_ts, max("timestamp") AS max_ts
  FROM change_log GROUP BY topic, "partition", "offset"),
txt AS (SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS v FROM rec),
cls AS (
  SELECT *, value IS NULL AS tomb,
         value IS NOT NULL AND NOT coalesce(json_valid(v) AND json_type(v) = 'OBJECT'
           AND json_type(v, '$.payload') = 'OBJECT' AND json_type(v, '$.payload.op') = 'VARCHAR', false) AS bad
  FROM txt)
SELECT topic, "partition", count(*) AS records, sum(copies) - count(*) AS redelivered,
       count(*) FILTER (WHERE tomb) AS tombstones, count(*) FILTER (WHERE bad) AS malformed,
       count(*) FILTER (WHERE NOT tomb AND NOT bad AND json_extract_string(v, '$.payload.op') = 'r') AS r,
       count(*) FILTER (WHERE NOT tomb AND NOT bad AND json_extract_string(v, '$.payload.op') = 'c') AS c,
       count(*) FILTER (WHERE NOT tomb AND NOT bad AND json_extract_string(v, '$.payload.op') = 'u') AS u,
       count(*) FILTER (WHERE NOT tomb AND NOT bad AND json_extract_string(v, '$.payload.op') = 'd') AS d,
       min("offset") AS min_offset, max("offset") AS max_offset, min(min_ts) AS min_ts, max(max_ts) AS max_ts
FROM cls GROUP BY topic, "partition"
