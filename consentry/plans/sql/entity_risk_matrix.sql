-- Busy organisations in a volume and risk quadrant, joining 90-day requests to all violations.
WITH g AS (
    SELECT e.entity_id, e.entity_name, e.entity_type, count(r.request_id) AS total_requests,
           count(v.violation_id) AS violation_count,
           count(*) FILTER (WHERE r.request_status = 'DENIED') AS denied_count,
           count(r.risk_score) AS n, sum(CAST(r.risk_score * 100 AS BIGINT)) AS s
    FROM authorized_entities e
    JOIN access_requests r ON r.entity_id = e.entity_id
         AND r.request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 90 DAY
    LEFT JOIN violations v ON v.entity_id = e.entity_id
    GROUP BY e.entity_id, e.entity_name, e.entity_type
    HAVING count(r.request_id) > 10
)
SELECT entity_id, entity_name, entity_type, total_requests,
       CASE WHEN n = 0 THEN NULL ELSE ((20 * s + n) // (2 * n)) / 1000.0 END AS avg_risk,
       violation_count, denied_count,
       CASE WHEN total_requests > 100 AND n > 0 AND s > 50 * n THEN 'HIGH RISK - HIGH VOLUME'
            WHEN total_requests > 100 THEN 'HIGH VOLUME - LOW RISK'
            WHEN n > 0 AND s > 50 * n THEN 'LOW VOLUME - HIGH RISK'
            ELSE 'LOW RISK - LOW VOLUME' END AS risk_category
FROM g
