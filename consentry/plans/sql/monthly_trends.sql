-- Credentials issued and consents granted, revoked, lapsed and in force per month.
WITH ended AS (
    SELECT granted_date, least(revoked_date, expiry_date) AS end_date,
           revoked_date IS NOT NULL AND (expiry_date IS NULL OR revoked_date <= expiry_date) AS revoked
    FROM consent_records
    WHERE granted_date IS NOT NULL
      AND NOT (consent_status IS NOT DISTINCT FROM 'REVOKED' AND revoked_date IS NULL)
      AND NOT (consent_status IS NOT DISTINCT FROM 'EXPIRED'
               AND (expiry_date IS NULL OR expiry_date > TIMESTAMP '2025-12-31 23:59:59'))
),
consents AS (SELECT * FROM ended WHERE end_date IS NULL OR end_date >= granted_date),
events AS (
    SELECT issue_date AS happened, 'issued' AS kind FROM digital_ids
    UNION ALL SELECT granted_date, 'granted' FROM consents
    UNION ALL SELECT end_date, CASE WHEN revoked THEN 'revoked' ELSE 'lapsed' END FROM consents
),
past AS (SELECT * FROM events WHERE happened <= TIMESTAMP '2025-12-31 23:59:59'),
months AS (
    SELECT unnest(generate_series((SELECT date_trunc('month', min(happened)) FROM past),
                                  TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS month
)
SELECT CAST(month AS DATE) AS month,
       (SELECT count(*) FROM past WHERE kind = 'issued' AND date_trunc('month', happened) = month) AS issued,
       (SELECT count(*) FROM past WHERE kind = 'granted' AND date_trunc('month', happened) = month) AS granted,
       (SELECT count(*) FROM past WHERE kind = 'revoked' AND date_trunc('month', happened) = month) AS revoked,
       (SELECT count(*) FROM past WHERE kind = 'lapsed' AND date_trunc('month', happened) = month) AS lapsed,
       (SELECT count(*) FROM consents
        WHERE granted_date <= TIMESTAMP '2025-12-31 23:59:59' AND granted_date < month + INTERVAL 1 MONTH
          AND (end_date IS NULL OR end_date >= month + INTERVAL 1 MONTH
               OR end_date > TIMESTAMP '2025-12-31 23:59:59')) AS in_force
FROM months
