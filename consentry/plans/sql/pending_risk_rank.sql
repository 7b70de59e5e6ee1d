-- PENDING requests numbered within their organisation by risk; the first 20 overall.
WITH p AS (
    SELECT entity_id,
           CAST(row_number() OVER (PARTITION BY entity_id
                                   ORDER BY risk_score DESC NULLS FIRST, request_date DESC,
                                            request_id) AS INTEGER) AS risk_rank,
           request_id, request_date, CAST(risk_score AS DOUBLE) AS risk_score
    FROM access_requests WHERE request_status = 'PENDING'
)
SELECT * FROM p ORDER BY entity_id, risk_rank LIMIT 20
