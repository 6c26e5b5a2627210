SELECT f.invoice_id, c.client_name, f.invoice_amount, f.outstanding_amount, f.days_outstanding
FROM fact_invoice_collections f LEFT JOIN clients c ON f.client_id = c.client_id
WHERE f.invoice_status = 'Overdue'
ORDER BY f.days_outstanding DESC, f.invoice_id
