-- The first five export rows.
SELECT * FROM posting_export ORDER BY row_no LIMIT 5
