SELECT * FROM query_history
WHERE start_time >= TIMESTAMP '2026-04-02 00:00:00'
  AND (upper(query_text) LIKE '%DIM_EMPLOYEE%' OR upper(query_text) LIKE '%BASE_SALARY%'
       OR upper(query_text) LIKE '%SSN%' OR upper(query_text) LIKE '%FACT_INVOICE%')
ORDER BY start_time DESC, query_id
