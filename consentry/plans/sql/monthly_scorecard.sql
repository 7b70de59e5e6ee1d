-- One row grading December 2025, the calendar month of 2025-12-31 23:59:59.
WITH r AS (
    SELECT count(*) AS t, count(*) FILTER (WHERE request_status = 'APPROVED') AS a
    FROM access_requests
    WHERE request_date >= TIMESTAMP '2025-12-01' AND request_date < TIMESTAMP '2026-01-01'
), v AS (
    SELECT count(*) AS n FROM violations
    WHERE violation_date >= TIMESTAMP '2025-12-01' AND violation_date < TIMESTAMP '2026-01-01'
), al AS (
    SELECT count(*) AS n FROM alerts
    WHERE alert_date >= TIMESTAMP '2025-12-01' AND alert_date < TIMESTAMP '2026-01-01'
      AND severity IN ('HIGH', 'CRITICAL')
), c AS (SELECT count(*) AS n FROM citizens WHERE status = 'ACTIVE'),
k AS (SELECT count(*) AS n FROM consent_records WHERE consent_status = 'GRANTED'),
m AS (
    SELECT DATE '2025-12-01' AS month, r.t AS total_requests, r.a AS approved,
           CASE WHEN r.t = 0 THEN NULL ELSE ((20000 * r.a + r.t) // (2 * r.t)) / 100.0 END
               AS approval_rate,
           v.n AS violations, al.n AS serious_alerts, c.n AS active_citizens,
           k.n AS granted_consents,
           CASE WHEN c.n = 0 THEN NULL ELSE ((20000 * k.n + c.n) // (2 * c.n)) / 100.0 END
               AS coverage
    FROM r, v, al, c, k
)
SELECT *,
       CASE WHEN violations = 0 AND approval_rate > 70 AND coverage > 80 THEN 'EXCELLENT'
            WHEN violations <= 2 AND approval_rate > 60 AND coverage > 70 THEN 'GOOD'
            WHEN violations <= 5 THEN 'NEEDS IMPROVEMENT'
            ELSE 'CRITICAL' END AS grade
FROM m
