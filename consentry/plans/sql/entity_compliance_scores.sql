-- Compliance grade per ACTIVE organisation name and type, joining requests to violations row by row.
WITH g AS (
    SELECT e.entity_name, e.entity_type, count(r.request_id) AS total_requests,
           count(v.violation_id) AS violations,
           count(r.risk_score) AS n, sum(CAST(r.risk_score * 100 AS BIGINT)) AS s
    FROM authorized_entities e
    LEFT JOIN access_requests r ON r.entity_id = e.entity_id
         AND r.request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 90 DAY
    LEFT JOIN violations v ON v.entity_id = e.entity_id
         AND v.violation_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 90 DAY
    WHERE e.status = 'ACTIVE'
    GROUP BY e.entity_name, e.entity_type
), m AS (
    SELECT *, CASE WHEN n = 0 THEN NULL ELSE ((20 * s + n) // (2 * n)) / 1000.0 END AS avg_risk
    FROM g
)
SELECT entity_name, entity_type, total_requests, violations, avg_risk,
       CASE WHEN violations = 0 AND s < 40 * n THEN 'EXCELLENT'
            WHEN violations <= 1 AND s < 50 * n THEN 'GOOD'
            WHEN violations <= 3 THEN 'NEEDS IMPROVEMENT'
            ELSE 'CRITICAL' END AS grade
FROM m
