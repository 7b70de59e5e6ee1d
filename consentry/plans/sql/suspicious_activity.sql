-- Organisations matching an abuse pattern at 2025-12-31 23:59:59.
WITH matched AS (
    SELECT entity_id, 'MULTIPLE_FAILURES' AS pattern, request_date FROM access_requests
    WHERE request_status = 'DENIED'
      AND request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 1 DAY
    UNION ALL
    SELECT entity_id, 'OFF_HOURS_ACCESS', request_date FROM access_requests
    WHERE request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 7 DAY
      AND (hour(request_date) = 23 OR hour(request_date) <= 5)
    UNION ALL
    SELECT entity_id, 'HIGH_RISK_PATTERN', request_date FROM access_requests
    WHERE request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 7 DAY
      AND risk_score >= 0.70
), grouped AS (
    SELECT entity_id, pattern, count(*) AS event_count,
           min(request_date) AS first_seen, max(request_date) AS last_seen
    FROM matched GROUP BY entity_id, pattern
    HAVING count(*) >= CASE pattern WHEN 'MULTIPLE_FAILURES' THEN 3
                                    WHEN 'OFF_HOURS_ACCESS' THEN 5 ELSE 10 END
)
SELECT g.entity_id, g.pattern, e.entity_name, e.entity_type, g.event_count, g.first_seen,
       g.last_seen,
       round((epoch_us(g.last_seen) - epoch_us(g.first_seen)) / 3600000000.0, 2) AS span_hours
FROM grouped g JOIN authorized_entities e ON e.entity_id = g.entity_id
