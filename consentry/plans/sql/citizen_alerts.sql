-- Alerts of citizens with review details and a readable status label.
SELECT alert_id, citizen_id, alert_type, severity, alert_message, alert_date,
       CASE WHEN status IN ('NEW', 'REVIEWED', 'RESOLVED') THEN status ELSE 'FALSE POSITIVE' END
           AS status_label,
       reviewed_by, reviewed_date, resolution_notes
FROM alerts WHERE citizen_id IS NOT NULL
