-- Distinct logs older than the 2555-day retention at 2025-12-31 23:59:59.
SELECT DISTINCT * FROM access_logs
WHERE action_timestamp < TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 2555 DAY
