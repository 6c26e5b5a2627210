SELECT CAST(row_number() OVER (ORDER BY t.invoiced DESC, t.client_id) AS INTEGER) AS rank, t.client_id, c.client_name, t.invoiced
FROM (
  SELECT client_id, CAST(sum(invoice_amount) AS DECIMAL(24,2)) AS invoiced
  FROM fact_invoice_collections WHERE client_id IS NOT NULL GROUP BY client_id
  ORDER BY invoiced DESC, client_id LIMIT 10
) t LEFT JOIN clients c ON t.client_id = c.client_id
ORDER BY rank
