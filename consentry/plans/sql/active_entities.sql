-- ACTIVE organisations with whole days to expiry (half away from zero).
WITH e AS (
    SELECT *, epoch_us(expiry_date) - epoch_us(TIMESTAMP '2025-12-31 23:59:59') AS us
    FROM authorized_entities WHERE status = 'ACTIVE'
)
SELECT entity_id, entity_name, entity_type, license_number, contact_person, contact_email,
       authorization_level, approved_date, expiry_date,
       CASE WHEN us >= 0 THEN (2 * us + 86400000000) // 172800000000
            ELSE -((-2 * us + 86400000000) // 172800000000) END AS days_to_expiry
FROM e
