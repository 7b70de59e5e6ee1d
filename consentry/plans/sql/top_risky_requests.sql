-- The ten requests of the seven days before 2025-12-31 23:59:59 with the highest risk.
WITH t AS (
    SELECT request_id, entity_id, request_date, risk_score FROM access_requests
    WHERE request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 7 DAY
    ORDER BY risk_score DESC NULLS FIRST, request_id LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC NULLS FIRST, request_id) AS INTEGER)
           AS row_num,
       CAST(rank() OVER (ORDER BY risk_score DESC NULLS FIRST) AS INTEGER) AS risk_rank,
       request_id, entity_id, request_date, CAST(risk_score AS DOUBLE) AS risk_score,
       CASE WHEN risk_score >= 0.70 THEN 'HIGH' WHEN risk_score >= 0.40 THEN 'MODERATE'
            ELSE 'LOW' END AS risk_band
FROM t
