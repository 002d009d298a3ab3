-- Served postings per state and city.
SELECT state, city_name, count(*) AS job_count FROM served_jobs GROUP BY state, city_name
