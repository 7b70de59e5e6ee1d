-- Alerts of the 30 days before 2025-12-31 23:59:59 with citizen, request, organisation, response hours.
WITH a AS (
    SELECT a.*, epoch_us(a.reviewed_date) - epoch_us(a.alert_date) AS us
    FROM alerts a
    WHERE a.alert_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY
)
SELECT a.alert_id, a.alert_date, a.alert_type, a.severity, a.status,
       c.first_name || ' ' || c.last_name AS citizen_name, r.request_id, e.entity_name,
       a.reviewed_by,
       CASE WHEN a.us >= 0 THEN ((2 * a.us + 36000000) // 72000000) / 100.0
            ELSE -((-2 * a.us + 36000000) // 72000000) / 100.0 END AS response_hours
FROM a
LEFT JOIN citizens c ON c.citizen_id = a.citizen_id
LEFT JOIN access_requests r ON r.request_id = a.request_id
LEFT JOIN authorized_entities e ON e.entity_id = r.entity_id
