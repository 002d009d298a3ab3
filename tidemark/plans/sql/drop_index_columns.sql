-- The postings export without its stale index column.
SELECT row_no, job_id, title, company_name, company_logo, city_name, state, postal_code, lat, lon, major_category, minor_category, pay_from, pay_to, pay_type, pay_currentcy, pay_option, work_schedule, status, description, requirements, benefits, bid, campaign_budget, campaign_id, feed_id FROM posting_export
