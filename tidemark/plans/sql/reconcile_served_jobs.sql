-- Jobs where serving and the latest source snapshot disagree.
WITH src AS (
  SELECT job_id, city_name, company_name, major_category, minor_category,
         CASE WHEN regexp_full_match(trim(pay_from, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(pay_from, ' ') AS FLOAT) END AS pay_from,
         CASE WHEN regexp_full_match(trim(pay_to, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(pay_to, ' ') AS FLOAT) END AS pay_to,
         pay_type, state, title, work_schedule
  FROM posting_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM posting_snapshots)),
j AS (
  SELECT coalesce(s.job_id, t.job_id) AS job_id, s.job_id IS NULL AS extra, t.job_id IS NULL AS missing,
         list_filter([
           CASE WHEN s.city_name IS DISTINCT FROM t.city_name THEN 'city_name' END,
           CASE WHEN s.company_name IS DISTINCT FROM t.company_name THEN 'company_name' END,
           CASE WHEN s.major_category IS DISTINCT FROM t.major_category THEN 'major_category' END,
           CASE WHEN s.minor_category IS DISTINCT FROM t.minor_category THEN 'minor_category' END,
           CASE WHEN s.pay_from IS DISTINCT FROM t.pay_from THEN 'pay_from' END,
           CASE WHEN s.pay_to IS DISTINCT FROM t.pay_to THEN 'pay_to' END,
           CASE WHEN s.pay_type IS DISTINCT FROM t.pay_type THEN 'pay_type' END,
           CASE WHEN s.state IS DISTINCT FROM t.state THEN 'state' END,
           CASE WHEN s.title IS DISTINCT FROM t.title THEN 'title' END,
           CASE WHEN s.work_schedule IS DISTINCT FROM t.work_schedule THEN 'work_schedule' END], lambda x: x IS NOT NULL) AS diffs
  FROM src s FULL OUTER JOIN served_jobs t ON s.job_id = t.job_id)
SELECT job_id,
       CASE WHEN missing THEN 'missing_in_serving' WHEN extra THEN 'extra_in_serving' ELSE 'different' END AS status,
       CASE WHEN missing OR extra THEN CAST([] AS VARCHAR[]) ELSE diffs END AS columns
FROM j WHERE missing OR extra OR len(diffs) > 0
