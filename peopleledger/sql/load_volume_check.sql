WITH loads AS (
    SELECT 'raw_timesheets' AS table_name, CAST(_loaded_at AS DATE) AS load_day FROM raw_timesheets
    UNION ALL SELECT 'raw_invoices', CAST(_loaded_at AS DATE) FROM raw_invoices
    UNION ALL SELECT 'raw_payments', CAST(updated_at AS DATE) FROM raw_payments
    UNION ALL SELECT 'stage_events', CAST(recorded_at AS DATE) FROM stage_events
), days AS (
    SELECT table_name, CAST(d AS DATE) AS load_day
    FROM (VALUES ('raw_timesheets'), ('raw_invoices'), ('raw_payments'), ('stage_events')) t(table_name),
        generate_series(DATE '2023-01-01', DATE '2026-06-30', INTERVAL 1 DAY) s(d)
), daily AS (
    SELECT d.table_name, d.load_day, count(l.load_day) AS row_count
    FROM days d LEFT JOIN loads l ON d.table_name = l.table_name AND d.load_day = l.load_day GROUP BY ALL
), compared AS (
    SELECT a.table_name, a.load_day, a.row_count, CASE WHEN count(b.row_count) = 4 THEN avg(b.row_count) END AS expected
    FROM daily a LEFT JOIN daily b ON a.table_name = b.table_name AND a.load_day - b.load_day IN (7, 14, 21, 28) GROUP BY ALL
)
SELECT *, CASE WHEN row_count < expected / 2 THEN 'LOW' WHEN row_count > expected * 2 THEN 'HIGH' ELSE 'OK' END AS status FROM compared
