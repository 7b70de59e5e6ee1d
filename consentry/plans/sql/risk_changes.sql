-- Per organisation in time order over the seven days before 2025-12-31 23:59:59; first 20 rows.
WITH w AS (
    SELECT entity_id, request_id, request_date, risk_score,
           lag(risk_score) OVER (PARTITION BY entity_id ORDER BY request_date, request_id) AS prev,
           lead(risk_score) OVER (PARTITION BY entity_id ORDER BY request_date, request_id) AS nxt,
           row_number() OVER (PARTITION BY entity_id ORDER BY request_date, request_id) AS k
    FROM access_requests
    WHERE request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 7 DAY
)
SELECT entity_id, request_id, request_date, CAST(risk_score AS DOUBLE) AS risk_score,
       CAST(prev AS DOUBLE) AS prev_risk, CAST(nxt AS DOUBLE) AS next_risk,
       CAST(CASE WHEN k = 1 THEN risk_score ELSE risk_score - prev END AS DOUBLE) AS risk_increase
FROM w ORDER BY entity_id, request_date, request_id LIMIT 20
