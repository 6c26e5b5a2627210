SELECT CAST(floor(actual_days_to_pay / 15) * 15 AS INTEGER) AS band_start, count(*) AS invoice_count
FROM fact_invoice_collections
WHERE invoice_status = 'Paid' AND actual_days_to_pay IS NOT NULL
GROUP BY 1
