-- Up to 100 PENDING requests with risk at or above 0.70, lowest request keys first.
SELECT request_id, entity_id, digital_id, request_date, CAST(risk_score AS DOUBLE) AS risk_score
FROM access_requests
WHERE request_status = 'PENDING' AND risk_score >= 0.70
ORDER BY request_id LIMIT 100
