-- Raw tracking lines after the five repair rules.
WITH s AS (SELECT line_no, regexp_replace(line, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS l FROM tracking_lines),
u AS (SELECT line_no, CASE WHEN starts_with(l, '"') AND ends_with(l, '"')
                          THEN CASE WHEN length(l) >= 2 THEN substr(l, 2, length(l) - 2) ELSE '' END ELSE l END AS l FROM s),
x AS (SELECT line_no, CASE WHEN ends_with(l, ';;;') THEN left(l, length(l) - 3) ELSE l END AS l FROM u),
repaired AS (SELECT line_no, replace(replace(l, '""', '"'), ',', '|') AS line FROM x)
SELECT line_no, line FROM repaired
