SELECT invoice_status, count(*) AS invoice_count FROM fact_invoice_collections GROUP BY invoice_status
