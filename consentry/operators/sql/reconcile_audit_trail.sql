-- Requests whose audit logs are missing, repeated, too early, or name no stored request.
WITH logs AS (
    SELECT DISTINCT log_id, request_id, action_type, action_timestamp FROM access_logs WHERE request_id IS NOT NULL
),
attempts AS (
    SELECT r.request_id, count(l.log_id) AS logs
    FROM access_requests r LEFT JOIN logs l ON l.request_id = r.request_id AND l.action_type = 'ATTEMPT'
    GROUP BY r.request_id
)
SELECT request_id, 'MISSING' AS problem, logs FROM attempts WHERE logs = 0
UNION ALL
SELECT request_id, 'REPEATED', logs FROM attempts WHERE logs > 1
UNION ALL
SELECT r.request_id, 'EARLY', count(*)
FROM access_requests r JOIN logs l ON l.request_id = r.request_id AND l.action_timestamp < r.request_date
GROUP BY r.request_id
UNION ALL
SELECT request_id, 'UNKNOWN_REQUEST', count(*)
FROM logs WHERE request_id NOT IN (SELECT request_id FROM access_requests)
GROUP BY request_id
