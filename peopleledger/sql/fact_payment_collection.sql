SELECT p.payment_id, p.invoice_id, i.client_id, i.invoice_date, p.payment_date, p.payment_amount, p.payment_method,
       CAST(p.payment_date - i.invoice_date AS INTEGER) AS days_to_pay,
       CAST(CASE WHEN i.invoice_amount <> 0 THEN round(CAST(p.payment_amount AS DECIMAL(30,6)) * 100 / i.invoice_amount, 2) END AS DECIMAL(12,2)) AS collection_rate
FROM stg_payments p JOIN stg_invoices i ON p.invoice_id = i.invoice_id
