-- Every consent as a period: from its grant to the first of revocation, expiry or the next grant
-- for the same citizen, category and organisation type; gaps in the record never read as consent.
WITH c AS (
    SELECT *, coalesce(granted_date, created_date) AS valid_from,
           upper(trim(consent_status)) AS status,
           TIMESTAMP '2025-12-31 23:59:59' AS now
    FROM consent_records
), d AS (
    SELECT *, CASE WHEN valid_from IS NOT NULL THEN lead(valid_from) OVER (
               PARTITION BY citizen_id, data_category_id, coalesce(entity_type, ''),
                            entity_type IS NULL, valid_from IS NULL
               ORDER BY valid_from, consent_id) END AS next_grant,
           CASE WHEN status = 'REVOKED' THEN coalesce(revoked_date, valid_from, now) END AS revoked,
           CASE WHEN status = 'EXPIRED' THEN least(expiry_date, now) ELSE expiry_date END AS expired
    FROM c
), e AS (SELECT *, least(revoked, expired, next_grant) AS valid_to FROM d)
SELECT consent_id, citizen_id, data_category_id, entity_type, consent_status, valid_from, valid_to,
       CASE WHEN valid_to IS NULL THEN NULL WHEN valid_to = revoked THEN 'REVOKED'
            WHEN valid_to = expired THEN 'EXPIRED' ELSE 'SUPERSEDED' END AS end_reason
FROM e
