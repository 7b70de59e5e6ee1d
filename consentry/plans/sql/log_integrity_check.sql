-- Distinct logs recorded as written before the action they describe.
SELECT DISTINCT log_id, request_id, action_timestamp, created_date,
       (epoch_us(action_timestamp) - epoch_us(created_date)) // 1000000 AS gap_seconds,
       'INTEGRITY VIOLATION' AS integrity_flag
FROM access_logs WHERE created_date < action_timestamp
