-- Pay statistics per minor category and pay type.
SELECT minor_category, pay_type, count(*) AS jobs, count(pay_from) AS priced,
       avg(CAST(pay_from AS DOUBLE)) AS avg_pay_from, avg(CAST(pay_to AS DOUBLE)) AS avg_pay_to,
       min(pay_from) AS min_pay_from, max(pay_from) AS max_pay_from
FROM served_jobs GROUP BY minor_category, pay_type
