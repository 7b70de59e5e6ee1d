-- Per calendar day and organisation over all requests: outcomes and risk statistics.
SELECT CAST(request_date AS DATE) AS access_day, entity_id, count(*) AS total,
       count(*) FILTER (WHERE request_status = 'APPROVED') AS approved,
       count(*) FILTER (WHERE request_status = 'DENIED') AS denied,
       count(*) FILTER (WHERE request_status = 'PENDING') AS pending,
       CASE WHEN count(risk_score) = 0 THEN NULL
            ELSE ((20 * sum(CAST(risk_score * 100 AS BIGINT)) + count(risk_score))
                  // (2 * count(risk_score))) / 1000.0 END AS avg_risk,
       CAST(max(risk_score) AS DOUBLE) AS max_risk, CAST(min(risk_score) AS DOUBLE) AS min_risk
FROM access_requests GROUP BY CAST(request_date AS DATE), entity_id
