-- The ten organisations with the most requests in the 30 days before 2025-12-31 23:59:59.
SELECT e.entity_id, e.entity_name, e.entity_type, count(*) AS total,
       count(*) FILTER (WHERE r.request_status = 'APPROVED') AS approved,
       count(*) FILTER (WHERE r.request_status = 'DENIED') AS denied,
       CASE WHEN count(r.risk_score) = 0 THEN NULL
            ELSE ((20 * sum(CAST(r.risk_score * 100 AS BIGINT)) + count(r.risk_score))
                  // (2 * count(r.risk_score))) / 1000.0 END AS avg_risk,
       ((20000 * count(*) FILTER (WHERE r.request_status = 'APPROVED') + count(*))
         // (2 * count(*))) / 100.0 AS approval_rate
FROM access_requests r JOIN authorized_entities e ON e.entity_id = r.entity_id
WHERE r.request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY
GROUP BY e.entity_id, e.entity_name, e.entity_type
ORDER BY total DESC, e.entity_id LIMIT 10
