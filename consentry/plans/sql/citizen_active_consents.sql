-- GRANTED consents with category, whole days to expiry (half away from zero) and expiry state.
WITH g AS (
    SELECT c.*, k.category_name, k.sensitivity_level,
           epoch_us(c.expiry_date) - epoch_us(TIMESTAMP '2025-12-31 23:59:59') AS us
    FROM consent_records c JOIN data_categories k ON k.category_id = c.data_category_id
    WHERE c.consent_status = 'GRANTED'
)
SELECT consent_id, citizen_id, category_name, sensitivity_level, consent_level, entity_type,
       granted_date, expiry_date,
       CASE WHEN us >= 0 THEN (2 * us + 86400000000) // 172800000000
            ELSE -((-2 * us + 86400000000) // 172800000000) END AS days_to_expiry,
       CASE WHEN expiry_date < TIMESTAMP '2025-12-31 23:59:59' THEN 'EXPIRED'
            WHEN expiry_date < TIMESTAMP '2025-12-31 23:59:59' + INTERVAL 30 DAY
                THEN 'EXPIRING SOON'
            ELSE 'ACTIVE' END AS expiry_state
FROM g
