-- Requests of the 30 days before 2025-12-31 23:59:59 per risk band with share and mean risk.
WITH banded AS (
    SELECT risk_score,
           CASE WHEN risk_score >= 0.70 THEN 'HIGH RISK' WHEN risk_score >= 0.40 THEN 'MODERATE RISK'
                ELSE 'LOW RISK' END AS risk_level
    FROM access_requests
    WHERE request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY
), total AS (SELECT count(*) AS t FROM banded)
SELECT risk_level, count(*) AS request_count,
       ((20000 * count(*) + min(t)) // (2 * min(t))) / 100.0 AS pct,
       CASE WHEN count(risk_score) = 0 THEN NULL
            ELSE ((20 * sum(CAST(risk_score * 100 AS BIGINT)) + count(risk_score))
                  // (2 * count(risk_score))) / 1000.0 END AS avg_risk
FROM banded, total GROUP BY risk_level
