-- The earliest load of each group of identical tracking events.
SELECT uuid, create_time, bid, bn, campaign_id, cd, custom_track, de, dl, dt, ed, ev, group_id, id, job_id, md, publisher_id, rl, sr, ts, tz, ua, uid, utm_campaign, utm_content, utm_medium, utm_source, utm_term, v, vp, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY create_time, bid, bn, campaign_id, cd, custom_track, de, dl, dt, ed, ev, group_id, id, job_id, md, publisher_id, rl, sr, ts, tz, ua, uid, utm_campaign, utm_content, utm_medium, utm_source, utm_term, v, vp ORDER BY updated_at, uuid) AS rn FROM tracking_store)
WHERE rn = 1
