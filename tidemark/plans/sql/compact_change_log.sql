-- Latest record per topic, partition and key; keys whose latest record is a tombstone are dropped.
WITH latest AS (
  SELECT topic, "partition", key, "offset", value, "timestamp",
         row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM change_log WHERE key IS NOT NULL)
SELECT topic, "partition", key, "offset", value, "timestamp" FROM latest WHERE rn = 1 AND value IS NOT NULL
