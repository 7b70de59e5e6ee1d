-- Requests of the seven days before 2025-12-31 23:59:59 per hour of day.
WITH r AS (
    SELECT CAST(hour(request_date) AS INTEGER) AS hour_of_day, risk_score, request_status
    FROM access_requests
    WHERE request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 7 DAY
), t AS (SELECT count(*) AS n FROM r)
SELECT hour_of_day, count(*) AS request_count,
       CASE WHEN count(risk_score) = 0 THEN NULL
            ELSE ((20 * sum(CAST(risk_score * 100 AS BIGINT)) + count(risk_score))
                  // (2 * count(risk_score))) / 1000.0 END AS avg_risk,
       count(*) FILTER (WHERE request_status = 'DENIED') AS denied,
       ((20000 * count(*) + min(n)) // (2 * min(n))) / 100.0 AS pct
FROM r, t GROUP BY hour_of_day
