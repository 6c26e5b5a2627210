SELECT timesheet_id, employee_id, project_id, client_id, week_start_date,
       CAST(year(week_start_date) AS INTEGER) AS fiscal_year,
       CAST(month(week_start_date) AS INTEGER) AS fiscal_month,
       billable_hours, non_billable_hours,
       CAST(total AS DECIMAL(8,2)) AS total_hours,
       CAST(CASE WHEN worked > 0 THEN round(CAST(billable_hours AS DECIMAL(20,10)) / worked, 4) ELSE 0 END AS DECIMAL(10,4)) AS utilization_rate,
       CAST(round(billable_hours * bill_rate, 2) AS DECIMAL(14,2)) AS billable_revenue,
       CAST(round(CAST(total AS DECIMAL(8,2)) * cost_rate, 2) AS DECIMAL(14,2)) AS total_cost,
       upper(trim(approval_status, ' ')) AS approval_status,
       updated_at
FROM (
  SELECT *,
         coalesce(billable_hours, 0) + coalesce(non_billable_hours, 0) + coalesce(overtime_hours, 0)
           + coalesce(pto_hours, 0) + coalesce(holiday_hours, 0) AS total,
         coalesce(billable_hours, 0) + coalesce(non_billable_hours, 0) AS worked,
         row_number() OVER (PARTITION BY timesheet_id ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST,
                            billable_hours DESC NULLS LAST, non_billable_hours DESC NULLS LAST, project_id DESC NULLS LAST,
                            employee_id DESC NULLS LAST, client_id DESC NULLS LAST, week_start_date DESC NULLS LAST,
                            overtime_hours DESC NULLS LAST, pto_hours DESC NULLS LAST, holiday_hours DESC NULLS LAST,
                            bill_rate DESC NULLS LAST, cost_rate DESC NULLS LAST, approval_status DESC NULLS LAST,
                            submitted_at DESC NULLS LAST) AS rn
  FROM raw_timesheets
  WHERE timesheet_id IS NOT NULL AND employee_id IS NOT NULL AND week_start_date IS NOT NULL
    AND approval_status <> 'REJECTED'
) WHERE rn = 1
