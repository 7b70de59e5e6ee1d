-- Denied logs of the 30 days before 2025-12-31 23:59:59 with request, organisation and citizen.
WITH l AS (
    SELECT DISTINCT * FROM access_logs
    WHERE action_result = 'DENIED'
      AND action_timestamp >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY
)
SELECT l.log_id, l.action_timestamp, l.action_by, l.denial_reason, l.ip_address, r.request_id,
       e.entity_name, e.entity_type, c.first_name || ' ' || c.last_name AS citizen_name,
       r.data_category
FROM l
JOIN access_requests r ON r.request_id = l.request_id
JOIN authorized_entities e ON e.entity_id = r.entity_id
JOIN digital_ids d ON d.digital_id = r.digital_id
JOIN citizens c ON c.citizen_id = d.citizen_id
