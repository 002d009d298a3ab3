-- Net changes between the earliest and latest postings snapshots.
WITH o AS (SELECT * FROM posting_snapshots WHERE snapshot_at = (SELECT min(snapshot_at) FROM posting_snapshots)),
     n AS (SELECT * FROM posting_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM posting_snapshots)),
     j AS (
       SELECT coalesce(n.job_id, o.job_id) AS job_id,
              CASE WHEN o.job_id IS NULL THEN 'c'
                   WHEN n.job_id IS NULL THEN 'd'
                   WHEN ROW(o.benefits, o.bid, o.campaign_budget, o.campaign_id, o.city_name, o.company_logo,
                o.company_name, o.description, o.feed_id, o.lat, o.lon, o.major_category,
                o.minor_category, o.pay_currentcy, o.pay_from, o.pay_option, o.pay_to, o.pay_type,
                o.postal_code, o.requirements, o.state, o.status, o.title, o.work_schedule,
                o.updated_at)
                        IS DISTINCT FROM
                        ROW(n.benefits, n.bid, n.campaign_budget, n.campaign_id, n.city_name, n.company_logo,
                n.company_name, n.description, n.feed_id, n.lat, n.lon, n.major_category,
                n.minor_category, n.pay_currentcy, n.pay_from, n.pay_option, n.pay_to, n.pay_type,
                n.postal_code, n.requirements, n.state, n.status, n.title, n.work_schedule,
                n.updated_at) THEN 'u' END AS op,
              n.benefits, n.bid, n.campaign_budget, n.campaign_id, n.city_name, n.company_logo,
                n.company_name, n.description, n.feed_id, n.lat, n.lon, n.major_category,
                n.minor_category, n.pay_currentcy, n.pay_from, n.pay_option, n.pay_to, n.pay_type,
                n.postal_code, n.requirements, n.state, n.status, n.title, n.work_schedule,
                n.updated_at
       FROM o FULL OUTER JOIN n ON o.job_id = n.job_id)
SELECT * FROM j WHERE op IS NOT NULL
