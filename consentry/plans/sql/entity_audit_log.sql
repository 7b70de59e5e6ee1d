-- Every organisation's requests with citizen and each distinct log.
WITH logs AS (SELECT DISTINCT * FROM access_logs WHERE request_id IS NOT NULL)
SELECT r.entity_id, r.request_id, r.request_date, c.first_name || ' ' || c.last_name AS citizen_name,
       r.data_category, r.request_status, CAST(r.risk_score AS DOUBLE) AS risk_score, l.log_id,
       l.action_type, l.action_timestamp, l.action_result
FROM access_requests r
JOIN digital_ids d ON d.digital_id = r.digital_id
JOIN citizens c ON c.citizen_id = d.citizen_id
LEFT JOIN logs l ON l.request_id = r.request_id
