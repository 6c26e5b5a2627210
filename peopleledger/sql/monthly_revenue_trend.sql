SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       strftime(make_date(year(invoice_date), month(invoice_date), 1), '%B') AS month_name,
       CAST(sum(invoice_amount) AS DECIMAL(24,2)) AS revenue_invoiced,
       CAST(sum(paid_amount) AS DECIMAL(24,2)) AS revenue_collected,
       CAST(sum(outstanding_amount) AS DECIMAL(24,2)) AS revenue_outstanding
FROM fact_invoice_collections
WHERE year(invoice_date) >= 2025
GROUP BY 1, 2, 3 ORDER BY 1, 2
