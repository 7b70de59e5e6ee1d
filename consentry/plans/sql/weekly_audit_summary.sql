-- The week of 2025-12-31 (Monday 2025-12-29 00:00 to Sunday 2026-01-04 00:00).
SELECT 'REQUESTS' AS section, request_status AS label, count(*) AS item_count,
       CASE WHEN count(risk_score) = 0 THEN NULL
            ELSE ((20 * sum(CAST(risk_score * 100 AS BIGINT)) + count(risk_score))
                  // (2 * count(risk_score))) / 1000.0 END AS avg_risk
FROM access_requests
WHERE request_date >= TIMESTAMP '2025-12-29' AND request_date < TIMESTAMP '2026-01-04'
GROUP BY request_status
UNION ALL
SELECT 'ALERTS', 'HIGH_OR_CRITICAL',
       (SELECT count(*) FROM alerts
         WHERE alert_date >= TIMESTAMP '2025-12-29' AND alert_date < TIMESTAMP '2026-01-04'
           AND severity IN ('HIGH', 'CRITICAL')), NULL
UNION ALL
SELECT 'VIOLATIONS', 'ALL',
       (SELECT count(*) FROM violations
         WHERE violation_date >= TIMESTAMP '2025-12-29'
           AND violation_date < TIMESTAMP '2026-01-04'), NULL
