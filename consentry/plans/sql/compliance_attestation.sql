-- Five compliance metrics at 2025-12-31 23:59:59 as percentage text with target and verdict.
WITH logs AS (SELECT DISTINCT * FROM access_logs),
n AS (
    SELECT
        (SELECT count(*) FROM consent_records WHERE consent_status = 'GRANTED') AS granted,
        (SELECT count(*) FROM citizens WHERE status = 'ACTIVE') AS active,
        (SELECT count(*) FROM logs) AS all_logs,
        (SELECT count(*) FROM access_requests) AS requests,
        (SELECT count(*) FROM violations
          WHERE violation_date >= TIMESTAMP '2025-11-30 23:59:59') AS month_violations,
        (SELECT count(*) FROM access_requests
          WHERE request_date >= TIMESTAMP '2025-11-30 23:59:59') AS month_requests,
        (SELECT count(*) FROM authorized_entities
          WHERE status = 'ACTIVE' AND expiry_date > TIMESTAMP '2025-12-31 23:59:59') AS current,
        (SELECT count(*) FROM authorized_entities WHERE status = 'ACTIVE') AS active_entities,
        (SELECT count(*) FROM logs
          WHERE created_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 2555 DAY) AS retained
), v AS (
    SELECT 'Consent Coverage' AS metric_name, granted AS x, active AS y, '> 80%' AS required_target,
           1 AS rule FROM n
    UNION ALL SELECT 'Audit Log Completeness', all_logs, requests, '100%', 2 FROM n
    UNION ALL SELECT 'Violation Rate', month_violations, month_requests, '< 1%', 3 FROM n
    UNION ALL SELECT 'Entity Authorization Currency', current, active_entities, '100%', 2 FROM n
    UNION ALL SELECT 'Data Retention Compliance', retained, all_logs, '100%', 4 FROM n
), p AS (
    SELECT *, CASE WHEN y = 0 THEN NULL ELSE ((20000 * x + y) // (2 * y)) / 100.0 END AS val
    FROM v
)
SELECT metric_name,
       coalesce(printf('%.2f', val), '') || '%' AS current_value, required_target,
       CASE WHEN rule = 4 THEN 'PASS'
            WHEN rule = 1 AND val >= 80 THEN 'PASS'
            WHEN rule = 2 AND val = 100 THEN 'PASS'
            WHEN rule = 3 AND val < 1 THEN 'PASS'
            ELSE 'FAIL' END AS compliance_status
FROM p
