SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY invoice_id
    ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST, client_id DESC NULLS LAST,
             project_id DESC NULLS LAST, consultant_id DESC NULLS LAST, invoice_number DESC NULLS LAST,
             invoice_date DESC NULLS LAST, due_date DESC NULLS LAST, invoice_status DESC NULLS LAST,
             invoice_amount DESC NULLS LAST, paid_amount DESC NULLS LAST, outstanding_amount DESC NULLS LAST,
             payment_date DESC NULLS LAST, payment_method DESC NULLS LAST, payment_reference DESC NULLS LAST,
             aging_bucket DESC NULLS LAST, payment_terms_days DESC NULLS LAST, actual_days_to_pay DESC NULLS LAST
  ) AS rn
  FROM (
    SELECT invoice_id, client_id, project_id, consultant_id,
           upper(trim(invoice_number, ' ')) AS invoice_number,
           invoice_date, due_date,
           upper(trim(invoice_status, ' ')) AS invoice_status,
           invoice_amount, paid_amount,
           CAST(invoice_amount - paid_amount AS DECIMAL(14,2)) AS outstanding_amount,
           payment_date,
           upper(trim(payment_method, ' ')) AS payment_method,
           trim(payment_reference, ' ') AS payment_reference,
           CASE WHEN invoice_amount = paid_amount THEN 'PAID'
                WHEN (DATE '2026-07-01' - due_date) <= 0 THEN 'CURRENT'
                WHEN (DATE '2026-07-01' - due_date) BETWEEN 1 AND 30 THEN '1-30 Days'
                WHEN (DATE '2026-07-01' - due_date) BETWEEN 31 AND 60 THEN '31-60 Days'
                WHEN (DATE '2026-07-01' - due_date) BETWEEN 61 AND 90 THEN '61-90 Days'
                ELSE '90+ Days' END AS aging_bucket,
           CAST(due_date - invoice_date AS INTEGER) AS payment_terms_days,
           CAST(payment_date - invoice_date AS INTEGER) AS actual_days_to_pay,
           updated_at, _loaded_at
    FROM raw_invoices
    WHERE invoice_id IS NOT NULL AND invoice_amount IS NOT NULL AND invoice_date IS NOT NULL
  )
) WHERE rn = 1
