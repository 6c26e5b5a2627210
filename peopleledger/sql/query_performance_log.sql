WITH runs AS (
    SELECT DISTINCT query_id, CAST(date_trunc('month', start_time) AS DATE) AS month, execution_status,
        epoch_us(end_time) - epoch_us(start_time) AS us,
        CASE WHEN contains(lower(query_text), 'fact_invoice') THEN 1 WHEN contains(lower(query_text), 'utilization') THEN 2
             WHEN contains(lower(query_text), 'recruit') THEN 3 ELSE 4 END AS r
    FROM query_history
)
SELECT month, ['Invoice Aging Dashboard', 'Utilization Summary', 'Recruiter Performance Report', 'Other'][r] AS report,
    count(*) AS runs, count(*) FILTER (execution_status = 'FAILED_WITH_ERROR') AS failed,
    avg(us) / 1e6 AS avg_seconds, quantile_disc(us, 0.95) / 1e6 AS p95_seconds,
    CASE WHEN r < 4 THEN count(*) FILTER (us > [3, 4, 5, NULL][r] * 1000000) END AS over_target,
    CASE WHEN r < 4 THEN count(*) FILTER (us > [10, 12, 15, NULL][r] * 1000000) END AS over_alert
FROM runs GROUP BY month, r
