-- Distinct audit logs that belong to a request.
SELECT DISTINCT request_id, log_id, action_type, action_timestamp, action_by, action_result,
       denial_reason, ip_address
FROM access_logs WHERE request_id IS NOT NULL
