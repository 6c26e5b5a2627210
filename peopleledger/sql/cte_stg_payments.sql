SELECT payment_id, invoice_id, payment_date, payment_amount, payment_method, updated_at FROM (
  SELECT payment_id, invoice_id, payment_date, payment_amount,
         upper(trim(payment_method, ' ')) AS payment_method, updated_at,
         row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC NULLS LAST) AS rn
  FROM raw_payments
  WHERE payment_id IS NOT NULL AND invoice_id IS NOT NULL AND payment_amount IS NOT NULL
) WHERE rn = 1
