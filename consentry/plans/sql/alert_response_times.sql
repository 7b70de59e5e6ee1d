-- Alerts of the 30 days before 2025-12-31 23:59:59 per type and severity, with hours to review.
WITH a AS (
    SELECT alert_type, severity, status,
           CASE WHEN reviewed_date IS NOT NULL
                THEN epoch_us(reviewed_date) - epoch_us(alert_date) END AS us
    FROM alerts WHERE alert_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY
)
SELECT alert_type, severity, count(*) AS total,
       count(*) FILTER (WHERE status IN ('RESOLVED', 'FALSE_POSITIVE')) AS resolved,
       round(avg(us) / 3600000000.0, 2) AS avg_hours,
       round(min(us) / 3600000000.0, 2) AS min_hours,
       round(max(us) / 3600000000.0, 2) AS max_hours
FROM a GROUP BY alert_type, severity
