SELECT f.client_id, c.client_name, f.invoice_amount, f.paid_amount, f.outstanding_ar,
       CAST(CASE WHEN f.invoice_amount = 0 THEN 0
                 ELSE round(CAST(f.paid_amount AS DECIMAL(30,6)) * 100 / CAST(f.invoice_amount AS DECIMAL(30,6)), 2) END AS DECIMAL(12,2)) AS collection_rate_pct
FROM (
  SELECT client_id,
         CAST(coalesce(sum(invoice_amount), 0) AS DECIMAL(24,2)) AS invoice_amount,
         CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(24,2)) AS paid_amount,
         CAST(coalesce(sum(CASE WHEN invoice_status <> 'Paid' THEN outstanding_amount END), 0) AS DECIMAL(24,2)) AS outstanding_ar
  FROM fact_invoice_collections GROUP BY client_id
) f LEFT JOIN clients c ON f.client_id = c.client_id
