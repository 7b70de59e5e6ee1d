-- Requests of the 30 days before 2025-12-31 23:59:59 per credential owner, with distinct logs.
WITH logs AS (SELECT DISTINCT * FROM access_logs WHERE request_id IS NOT NULL)
SELECT d.citizen_id, r.request_id, r.request_date, e.entity_name, r.data_category,
       r.request_status, l.log_id, l.action_type, l.action_timestamp, l.action_result
FROM access_requests r
JOIN digital_ids d ON d.digital_id = r.digital_id
JOIN authorized_entities e ON e.entity_id = r.entity_id
LEFT JOIN logs l ON l.request_id = r.request_id
WHERE r.request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY
