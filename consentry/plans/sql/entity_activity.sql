-- Requests of the 30 days before 2025-12-31 23:59:59 with their distinct logs.
WITH logs AS (SELECT DISTINCT * FROM access_logs WHERE request_id IS NOT NULL)
SELECT r.entity_id, r.request_id, r.request_date, r.data_category, r.request_status,
       CAST(r.risk_score AS DOUBLE) AS risk_score, l.log_id, l.action_type, l.action_timestamp,
       l.action_result
FROM access_requests r LEFT JOIN logs l ON l.request_id = r.request_id
WHERE r.request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY
