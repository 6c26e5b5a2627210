SELECT c.client_name, f.aging_bucket,
       count(*) AS invoice_count,
       CAST(sum(f.invoice_amount) AS DECIMAL(24,2)) AS total_invoiced,
       CAST(sum(f.paid_amount) AS DECIMAL(24,2)) AS total_paid,
       CAST(sum(f.outstanding_amount) AS DECIMAL(24,2)) AS total_outstanding,
       CAST(round(CAST(sum(f.paid_amount) AS DECIMAL(30,6)) * 100 / nullif(CAST(sum(f.invoice_amount) AS DECIMAL(30,6)), 0), 2) AS DECIMAL(12,2)) AS collection_rate_pct
FROM fact_invoice_collections f
JOIN clients c ON f.client_id = c.client_id
WHERE f.invoice_status IN ('Open', 'Partial', 'Overdue')
GROUP BY c.client_name, f.aging_bucket
ORDER BY c.client_name, f.aging_bucket
