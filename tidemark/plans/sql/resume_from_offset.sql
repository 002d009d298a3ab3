-- Export rows at or after each file's saved next row.
WITH pos AS (
  SELECT 'search.csv' AS file_name, row_no AS position FROM posting_export
  UNION ALL
  SELECT 'tracking_clean.csv', line_no - 1 FROM tracking_lines WHERE line_no >= 1)
SELECT p.file_name, p.position
FROM pos p LEFT JOIN load_offsets o ON o.file_name = p.file_name
WHERE p.position >= coalesce(o.next_row, 0)
