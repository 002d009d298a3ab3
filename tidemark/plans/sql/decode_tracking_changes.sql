-- Decoded rows of the cdc.public.tracking_events records, once per partition and offset.
WITH rec AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS v
  FROM change_log WHERE topic = 'cdc.public.tracking_events'),
ok AS (
  SELECT * FROM rec
  WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.payload') = 'OBJECT'
    AND json_type(v, '$.payload.after') = 'OBJECT')
SELECT "partition", "offset", json_extract_string(v, '$.payload.op') AS op, json_extract_string(v, '$.payload.after.uuid') AS uuid, json_extract_string(v, '$.payload.after.create_time') AS create_time, json_extract_string(v, '$.payload.after.job_id') AS job_id, json_extract_string(v, '$.payload.after.custom_track') AS custom_track, json_extract_string(v, '$.payload.after.bid') AS bid, json_extract_string(v, '$.payload.after.campaign_id') AS campaign_id, json_extract_string(v, '$.payload.after.group_id') AS group_id, json_extract_string(v, '$.payload.after.publisher_id') AS publisher_id, json_extract_string(v, '$.payload.after.ev') AS ev, json_extract_string(v, '$.payload.after.ts') AS ts
FROM ok WHERE json_extract_string(v, '$.payload.after.uuid') IS NOT NULL
