-- The keys of all rows about each citizen.
WITH requests AS (
    SELECT r.request_id, d.citizen_id FROM access_requests r JOIN digital_ids d ON d.digital_id = r.digital_id
),
alerts_about AS (
    SELECT alert_id, citizen_id FROM alerts WHERE citizen_id IS NOT NULL
    UNION ALL
    SELECT a.alert_id, r.citizen_id FROM alerts a JOIN requests r ON r.request_id = a.request_id
    WHERE a.citizen_id IS NULL
)
SELECT c.citizen_id,
       coalesce((SELECT list(digital_id ORDER BY digital_id) FROM digital_ids d
                 WHERE d.citizen_id = c.citizen_id), []) AS credentials,
       coalesce((SELECT list(consent_id ORDER BY consent_id) FROM consent_records k
                 WHERE k.citizen_id = c.citizen_id), []) AS consents,
       coalesce((SELECT list(request_id ORDER BY request_id) FROM requests r
                 WHERE r.citizen_id = c.citizen_id), []) AS requests,
       coalesce((SELECT list_sort(list(DISTINCT l.log_id)) FROM access_logs l JOIN requests r ON r.request_id = l.request_id
                 WHERE r.citizen_id = c.citizen_id), []) AS logs,
       coalesce((SELECT list(alert_id ORDER BY alert_id) FROM alerts_about a
                 WHERE a.citizen_id = c.citizen_id), []) AS alerts,
       coalesce((SELECT list(v.violation_id ORDER BY v.violation_id) FROM violations v
                 JOIN requests r ON r.request_id = v.request_id WHERE r.citizen_id = c.citizen_id), []) AS violations
FROM citizens c
