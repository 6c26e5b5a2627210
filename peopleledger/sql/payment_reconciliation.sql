WITH received AS (
  SELECT invoice_id, count(*) AS payments, sum(payment_amount) AS amount FROM stg_payments GROUP BY invoice_id
), ids AS (
  SELECT invoice_id FROM stg_invoices UNION SELECT invoice_id FROM stg_payments
)
SELECT ids.invoice_id, i.invoice_amount, i.paid_amount, coalesce(r.payments, 0) AS payment_count,
       coalesce(r.amount, 0) AS received_amount,
       coalesce(r.amount, 0) - coalesce(i.paid_amount, 0) AS difference,
       CASE WHEN i.invoice_id IS NULL THEN 'NO_INVOICE'
            ELSE ['SHORT', 'MATCHED', 'EXCESS'][CAST(sign(coalesce(r.amount, 0) - coalesce(i.paid_amount, 0)) AS INTEGER) + 2] END AS status
FROM ids LEFT JOIN stg_invoices i USING (invoice_id) LEFT JOIN received r USING (invoice_id)
