-- Citizens to tell after a data breach at an organisation, with what it had seen.
WITH breaches AS (
    SELECT r.entity_id, a.citizen_id, a.alert_date
    FROM alerts a JOIN access_requests r ON r.request_id = a.request_id
    WHERE a.alert_type = 'DATA_BREACH' AND a.status IS DISTINCT FROM 'FALSE_POSITIVE' AND a.alert_date IS NOT NULL
),
breached AS (SELECT entity_id, max(alert_date) AS breach_date FROM breaches GROUP BY entity_id),
accesses AS (
    SELECT b.entity_id, d.citizen_id, l.action_timestamp, r.data_category
    FROM (SELECT DISTINCT log_id, request_id, action_type, action_result, action_timestamp FROM access_logs) l
    JOIN access_requests r ON r.request_id = l.request_id
    JOIN breached b ON b.entity_id = r.entity_id
    JOIN digital_ids d ON d.digital_id = r.digital_id
    WHERE l.action_type IN ('VIEW', 'DOWNLOAD') AND l.action_result = 'SUCCESS'
      AND l.action_timestamp <= b.breach_date
),
people AS (
    SELECT entity_id, citizen_id FROM accesses
    UNION SELECT entity_id, citizen_id FROM breaches WHERE citizen_id IS NOT NULL
)
SELECT p.entity_id, p.citizen_id, b.breach_date, count(a.action_timestamp) AS accesses,
       max(a.action_timestamp) AS last_access,
       coalesce(list_sort(list(DISTINCT a.data_category) FILTER (a.data_category IS NOT NULL)), []) AS categories
FROM people p JOIN breached b ON b.entity_id = p.entity_id
LEFT JOIN accesses a ON a.entity_id = p.entity_id AND a.citizen_id = p.citizen_id
GROUP BY p.entity_id, p.citizen_id, b.breach_date
