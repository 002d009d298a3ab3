-- Sessions per user split by more than thirty minutes of inactivity.
WITH ev AS (SELECT uid, job_id, CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(ts, 1, 4) >= '0001' THEN CAST(try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS t FROM tracking_store),
ok AS (SELECT * FROM ev WHERE uid IS NOT NULL AND t IS NOT NULL),
flagged AS (SELECT *, CASE WHEN date_diff('second', lag(t) OVER (PARTITION BY uid ORDER BY t), t) <= 1800 THEN 0 ELSE 1 END AS starts FROM ok),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY uid ORDER BY t, starts DESC ROWS UNBOUNDED PRECEDING) AS sid FROM flagged)
SELECT uid, min(t) AS session_start, max(t) AS session_end, count(*) AS events, count(DISTINCT job_id) AS jobs
FROM numbered GROUP BY uid, sid
