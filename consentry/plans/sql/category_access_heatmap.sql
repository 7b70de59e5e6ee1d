-- Requests of the 30 days before 2025-12-31 23:59:59 per organisation type and requested category.
SELECT e.entity_type, r.data_category, count(*) AS request_count,
       CASE WHEN count(r.risk_score) = 0 THEN NULL
            ELSE ((20 * sum(CAST(r.risk_score * 100 AS BIGINT)) + count(r.risk_score))
                  // (2 * count(r.risk_score))) / 1000.0 END AS avg_risk,
       count(*) FILTER (WHERE r.request_status = 'DENIED') AS denied
FROM access_requests r JOIN authorized_entities e ON e.entity_id = r.entity_id
WHERE r.request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY
GROUP BY e.entity_type, r.data_category
