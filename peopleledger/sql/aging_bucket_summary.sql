SELECT aging_bucket, CAST(sum(outstanding_amount) AS DECIMAL(24,2)) AS outstanding, count(*) AS invoice_count
FROM fact_invoice_collections WHERE invoice_status IN ('Open', 'Overdue') GROUP BY aging_bucket
