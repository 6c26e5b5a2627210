WITH months AS (
  SELECT project_id, CAST(date_trunc('month', week_start_date) AS DATE) AS month FROM stg_timesheets
  UNION
  SELECT project_id, CAST(date_trunc('month', invoice_date) AS DATE) FROM fact_invoice_collections WHERE invoice_status <> 'Cancelled'
), work AS (
  SELECT project_id, CAST(date_trunc('month', week_start_date) AS DATE) AS month,
         sum(billable_hours) AS hours, sum(billable_revenue) AS revenue, sum(total_cost) AS cost
  FROM stg_timesheets GROUP BY ALL
), billed AS (
  SELECT project_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, sum(invoice_amount) AS invoiced
  FROM fact_invoice_collections WHERE invoice_status <> 'Cancelled' GROUP BY ALL
), projects AS (
  SELECT project_id, arg_max(client_id, updated_at) AS client_id FROM raw_projects GROUP BY project_id
), rows AS (
  SELECT m.project_id, m.month, p.client_id, coalesce(w.hours, 0) AS hours, coalesce(w.revenue, 0) AS revenue,
         coalesce(w.cost, 0) AS cost, coalesce(b.invoiced, 0) AS invoiced
  FROM months m
  LEFT JOIN work w ON w.project_id = m.project_id AND w.month IS NOT DISTINCT FROM m.month
  LEFT JOIN billed b ON b.project_id = m.project_id AND b.month IS NOT DISTINCT FROM m.month
  LEFT JOIN projects p ON p.project_id = m.project_id
)
SELECT project_id, month, client_id, hours, revenue, cost, revenue - cost AS margin,
       CASE WHEN revenue <> 0 THEN round(CAST((revenue - cost) * 100 AS DOUBLE) / CAST(revenue AS DOUBLE), 2) END AS margin_pct,
       invoiced, sum(revenue - invoiced) OVER (PARTITION BY project_id ORDER BY month) AS unbilled_to_date
FROM rows
