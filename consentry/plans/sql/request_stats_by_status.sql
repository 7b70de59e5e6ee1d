-- Per stored request status: count, mean risk (3 places), earliest and latest request.
SELECT request_status, count(*) AS request_count,
       CASE WHEN count(risk_score) = 0 THEN NULL
            ELSE ((20 * sum(CAST(risk_score * 100 AS BIGINT)) + count(risk_score))
                  // (2 * count(risk_score))) / 1000.0 END AS avg_risk,
       min(request_date) AS earliest, max(request_date) AS latest
FROM access_requests GROUP BY request_status
