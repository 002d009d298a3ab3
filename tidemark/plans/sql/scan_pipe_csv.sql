-- Repaired tracking data lines split on every '|' (the header lists the 29 fields in order).
WITH s AS (SELECT line_no, regexp_replace(line, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS l FROM tracking_lines),
u AS (SELECT line_no, CASE WHEN starts_with(l, '"') AND ends_with(l, '"')
                          THEN CASE WHEN length(l) >= 2 THEN substr(l, 2, length(l) - 2) ELSE '' END ELSE l END AS l FROM s),
x AS (SELECT line_no, CASE WHEN ends_with(l, ';;;') THEN left(l, length(l) - 3) ELSE l END AS l FROM u),
repaired AS (SELECT line_no, replace(replace(l, '""', '"'), ',', '|') AS line FROM x)
SELECT line_no, nullif(parts[1], '') AS create_time, nullif(parts[2], '') AS bid, nullif(parts[3], '') AS bn, nullif(parts[4], '') AS campaign_id, nullif(parts[5], '') AS cd, nullif(parts[6], '') AS custom_track, nullif(parts[7], '') AS de, nullif(parts[8], '') AS dl, nullif(parts[9], '') AS dt, nullif(parts[10], '') AS ed, nullif(parts[11], '') AS ev, nullif(parts[12], '') AS group_id, nullif(parts[13], '') AS id, nullif(parts[14], '') AS job_id, nullif(parts[15], '') AS md, nullif(parts[16], '') AS publisher_id, nullif(parts[17], '') AS rl, nullif(parts[18], '') AS sr, nullif(parts[19], '') AS ts, nullif(parts[20], '') AS tz, nullif(parts[21], '') AS ua, nullif(parts[22], '') AS uid, nullif(parts[23], '') AS utm_campaign, nullif(parts[24], '') AS utm_content, nullif(parts[25], '') AS utm_medium, nullif(parts[26], '') AS utm_source, nullif(parts[27], '') AS utm_term, nullif(parts[28], '') AS v, nullif(parts[29], '') AS vp
FROM (SELECT line_no, string_split(line, '|') AS parts FROM repaired WHERE line_no >= 1)
