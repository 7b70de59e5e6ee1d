-- Every request with organisation, citizen and each of its distinct logs.
WITH logs AS (SELECT DISTINCT * FROM access_logs WHERE request_id IS NOT NULL)
SELECT r.request_id, r.request_date, e.entity_name, e.entity_type,
       c.first_name || ' ' || c.last_name AS citizen_name, c.national_id, r.data_category,
       r.purpose, r.request_status, CAST(r.risk_score AS DOUBLE) AS risk_score, l.log_id,
       l.action_type, l.action_timestamp, l.action_by, l.action_result, l.denial_reason
FROM access_requests r
JOIN authorized_entities e ON e.entity_id = r.entity_id
JOIN digital_ids d ON d.digital_id = r.digital_id
JOIN citizens c ON c.citizen_id = d.citizen_id
LEFT JOIN logs l ON l.request_id = r.request_id
