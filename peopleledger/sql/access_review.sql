WITH grants AS (
    SELECT user_name, role_name, count(DISTINCT CASE WHEN access_level <> 'NONE' THEN department_id END) AS departments
    FROM dept_access GROUP BY ALL
), used AS (
    SELECT user_name, role_name, count(DISTINCT query_id) AS queries,
        count(DISTINCT CASE WHEN upper(query_text) LIKE '%DIM_EMPLOYEE%' OR upper(query_text) LIKE '%BASE_SALARY%'
            OR upper(query_text) LIKE '%SSN%' OR upper(query_text) LIKE '%FACT_INVOICE%' THEN query_id END) AS sensitive_queries,
        max(start_time) AS last_query
    FROM query_history WHERE start_time >= '2025-07-01' AND start_time < '2026-07-01' GROUP BY ALL
)
SELECT user_name, role_name, coalesce(departments, 0) AS departments, coalesce(queries, 0) AS queries,
    coalesce(sensitive_queries, 0) AS sensitive_queries, last_query,
    CASE WHEN coalesce(queries, 0) = 0 THEN 'UNUSED'
         WHEN coalesce(departments, 0) = 0 AND role_name NOT IN ('DBA_ROLE', 'DATA_ENGINEER_ROLE', 'EXECUTIVE_ROLE') THEN 'NO_GRANT'
         ELSE 'OK' END AS finding
FROM grants FULL JOIN used USING (user_name, role_name)
