-- Requests of any status with risk at or above 0.70, with their organisation.
SELECT r.request_id, e.entity_name, e.entity_type, r.data_category, r.request_date,
       r.request_status, CAST(r.risk_score AS DOUBLE) AS risk_score
FROM access_requests r JOIN authorized_entities e ON e.entity_id = r.entity_id
WHERE r.risk_score >= 0.70
