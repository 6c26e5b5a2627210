SELECT fiscal_year,
       CAST(coalesce(sum(billable_revenue), 0) AS DECIMAL(24,2)) AS revenue,
       count(DISTINCT employee_id) AS consultants,
       CAST(coalesce(sum(billable_revenue), 0) AS DOUBLE) / count(DISTINCT employee_id) AS revenue_per_consultant
FROM stg_timesheets GROUP BY fiscal_year
