-- Records that yield no row and are not deletes, with the first failing reason.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS v
  FROM change_log WHERE topic IN ('cdc.public.search_by_jobid', 'cdc.public.tracking_events')),
r AS (
  SELECT topic, "partition", "offset",
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN NOT coalesce(json_valid(v) AND json_type(v) = 'OBJECT', false) THEN 'malformed'
         WHEN coalesce(json_type(v, '$.payload') <> 'OBJECT', true) THEN 'no_payload'
         WHEN coalesce(json_type(v, '$.payload.after') <> 'OBJECT', true) THEN
              CASE WHEN json_extract_string(v, '$.payload.op') IS NOT DISTINCT FROM 'd' THEN NULL ELSE 'no_after' END
         WHEN json_extract_string(v, '$.payload.after.' || CASE WHEN topic = 'cdc.public.search_by_jobid' THEN 'job_id' ELSE 'uuid' END) IS NULL
              THEN 'null_key' END AS reason
  FROM rec)
SELECT * FROM r WHERE reason IS NOT NULL
