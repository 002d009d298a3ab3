-- Each row of the latest postings snapshot as one 'r' event.
SELECT job_id, 'r' AS op, benefits, bid, campaign_budget, campaign_id, city_name, company_logo, company_name, description, feed_id, lat, lon, major_category, minor_category, pay_currentcy, pay_from, pay_option, pay_to, pay_type, postal_code, requirements, state, status, title, work_schedule, updated_at
FROM posting_snapshots
WHERE snapshot_at = (SELECT max(snapshot_at) FROM posting_snapshots)
