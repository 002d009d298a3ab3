-- Pay text of every source posting as 32-bit floats.
SELECT job_id, snapshot_at,
       CASE WHEN regexp_full_match(trim(pay_from, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(pay_from, ' ') AS FLOAT) END AS pay_from,
       CASE WHEN regexp_full_match(trim(pay_to, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(pay_to, ' ') AS FLOAT) END AS pay_to
FROM posting_snapshots
