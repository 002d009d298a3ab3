-- Source values longer than the serving widths.
WITH v AS (
  SELECT job_id, snapshot_at, unnest([
    {'c': 'job_id', 'v': job_id, 'w': 50}, {'c': 'company_name', 'v': company_name, 'w': 255},
    {'c': 'title', 'v': title, 'w': 255}, {'c': 'city_name', 'v': city_name, 'w': 255},
    {'c': 'state', 'v': state, 'w': 255}, {'c': 'major_category', 'v': major_category, 'w': 255},
    {'c': 'minor_category', 'v': minor_category, 'w': 255}, {'c': 'pay_type', 'v': pay_type, 'w': 50},
    {'c': 'work_schedule', 'v': work_schedule, 'w': 50}]) AS x
  FROM posting_snapshots)
SELECT job_id, snapshot_at, x.c AS column_name, CAST(length(x.v) AS INTEGER) AS length FROM v WHERE length(x.v) > x.w
