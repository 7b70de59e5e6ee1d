-- Requests of December 2025 per organisation name and type, plus a grand total row.
SELECT e.entity_name, e.entity_type, count(*) AS total,
       count(*) FILTER (WHERE r.request_status = 'APPROVED') AS approved,
       count(*) FILTER (WHERE r.request_status = 'DENIED') AS denied,
       CASE WHEN count(r.risk_score) = 0 THEN NULL
            ELSE ((2 * sum(CAST(r.risk_score * 100 AS BIGINT)) + count(r.risk_score))
                  // (2 * count(r.risk_score))) / 100.0 END AS avg_risk
FROM access_requests r JOIN authorized_entities e ON e.entity_id = r.entity_id
WHERE r.request_date >= TIMESTAMP '2025-12-01' AND r.request_date < TIMESTAMP '2026-01-01'
GROUP BY GROUPING SETS ((e.entity_name, e.entity_type), ())
