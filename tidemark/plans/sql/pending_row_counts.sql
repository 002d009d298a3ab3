-- Data rows and rows still to load per export file.
WITH pos AS (
  SELECT 'search.csv' AS file_name, row_no AS position FROM posting_export
  UNION ALL
  SELECT 'tracking_clean.csv', line_no - 1 FROM tracking_lines WHERE line_no >= 1),
files AS (SELECT * FROM (VALUES ('search.csv'), ('tracking_clean.csv')) t(file_name)),
nxt AS (SELECT f.file_name, coalesce(o.next_row, 0) AS next_row FROM files f LEFT JOIN load_offsets o ON o.file_name = f.file_name)
SELECT n.file_name, count(p.position) AS total_rows, count(p.position) FILTER (WHERE p.position >= n.next_row) AS pending_rows,
       n.next_row
FROM nxt n LEFT JOIN pos p ON p.file_name = n.file_name
GROUP BY n.file_name, n.next_row
