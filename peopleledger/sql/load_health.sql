SELECT table_name, latest_date, coalesce(latest_date >= DATE '2026-06-30', false) AS has_yesterday, row_count FROM (
  SELECT 'raw_timesheets' AS table_name, max(week_start_date) AS latest_date, count(*) AS row_count FROM raw_timesheets
  UNION ALL SELECT 'raw_invoices', max(invoice_date), count(*) FROM raw_invoices
  UNION ALL SELECT 'raw_payments', max(payment_date), count(*) FROM raw_payments
  UNION ALL SELECT 'stage_events', max(stage_entry_date), count(*) FROM stage_events
)
