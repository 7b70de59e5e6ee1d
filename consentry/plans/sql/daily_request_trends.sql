-- Per day of the 30 days before 2025-12-31 23:59:59: outcomes, mean and highest risk.
SELECT CAST(request_date AS DATE) AS request_day, count(*) AS total,
       count(*) FILTER (WHERE request_status = 'APPROVED') AS approved,
       count(*) FILTER (WHERE request_status = 'DENIED') AS denied,
       count(*) FILTER (WHERE request_status = 'PENDING') AS pending,
       CASE WHEN count(risk_score) = 0 THEN NULL
            ELSE ((20 * sum(CAST(risk_score * 100 AS BIGINT)) + count(risk_score))
                  // (2 * count(risk_score))) / 1000.0 END AS avg_risk,
       CAST(max(risk_score) AS DOUBLE) AS max_risk
FROM access_requests
WHERE request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY
GROUP BY CAST(request_date AS DATE)
