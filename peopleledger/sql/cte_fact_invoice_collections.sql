SELECT invoice_id, client_id, project_id, invoice_date, due_date, invoice_amount, paid_amount, outstanding_amount,
       CAST(DATE '2026-07-01' - invoice_date AS INTEGER) AS days_outstanding,
       CASE WHEN DATE '2026-07-01' - invoice_date <= 30 THEN '0-30'
            WHEN DATE '2026-07-01' - invoice_date <= 60 THEN '31-60'
            WHEN DATE '2026-07-01' - invoice_date <= 90 THEN '61-90'
            ELSE '90+' END AS aging_bucket,
       aging_bucket AS due_aging_bucket,
       invoice_status AS source_status,
       CASE WHEN invoice_status = 'CANCELLED' THEN 'Cancelled'
            WHEN outstanding_amount <= 0 THEN 'Paid'
            WHEN due_date < DATE '2026-07-01' THEN 'Overdue'
            WHEN paid_amount > 0 THEN 'Partial'
            ELSE 'Open' END AS invoice_status,
       actual_days_to_pay, updated_at
FROM stg_invoices
