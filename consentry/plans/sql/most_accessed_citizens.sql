-- The ten citizens most requested in the 90 days before 2025-12-31 23:59:59.
SELECT c.citizen_id, c.first_name || ' ' || c.last_name AS citizen_name, count(*) AS request_count,
       count(*) FILTER (WHERE r.request_status = 'APPROVED') AS approved,
       count(*) FILTER (WHERE r.request_status = 'DENIED') AS denied,
       CASE WHEN count(r.risk_score) = 0 THEN NULL
            ELSE ((20 * sum(CAST(r.risk_score * 100 AS BIGINT)) + count(r.risk_score))
                  // (2 * count(r.risk_score))) / 1000.0 END AS avg_risk
FROM access_requests r
JOIN digital_ids d ON d.digital_id = r.digital_id
JOIN citizens c ON c.citizen_id = d.citizen_id
WHERE r.request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 90 DAY
GROUP BY c.citizen_id, c.first_name, c.last_name
ORDER BY request_count DESC, c.citizen_id LIMIT 10
