-- Four counts for 2025-12-31, the calendar day of the clock.
SELECT 'requests' AS metric,
       (SELECT count(*) FROM access_requests
         WHERE CAST(request_date AS DATE) = DATE '2025-12-31') AS row_count
UNION ALL
SELECT 'new_citizens', (SELECT count(*) FROM citizens
                         WHERE CAST(registration_date AS DATE) = DATE '2025-12-31')
UNION ALL
SELECT 'alerts', (SELECT count(*) FROM alerts WHERE CAST(alert_date AS DATE) = DATE '2025-12-31')
UNION ALL
SELECT 'violations', (SELECT count(*) FROM violations
                       WHERE CAST(violation_date AS DATE) = DATE '2025-12-31')
