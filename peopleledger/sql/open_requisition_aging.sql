SELECT department, count(*) AS open_count, avg(DATE '2026-07-01' - open_date) AS avg_age_days
FROM stg_requisitions WHERE status = 'Open' GROUP BY department
