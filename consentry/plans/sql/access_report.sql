-- Requests of December 2025 (inclusive bounds) per organisation name and status.
SELECT e.entity_name, r.request_status, count(*) AS request_count,
       CASE WHEN count(r.risk_score) = 0 THEN NULL
            ELSE ((2 * sum(CAST(r.risk_score * 100 AS BIGINT)) + count(r.risk_score))
                  // (2 * count(r.risk_score))) / 100.0 END AS avg_risk
FROM access_requests r JOIN authorized_entities e ON e.entity_id = r.entity_id
WHERE r.request_date BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
GROUP BY e.entity_name, r.request_status
