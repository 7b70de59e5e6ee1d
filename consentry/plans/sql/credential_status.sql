-- Credentials of ACTIVE citizens with whole days to expiry and a state.
WITH j AS (
    SELECT d.digital_id, c.citizen_id, c.first_name || ' ' || c.last_name AS citizen_name,
           d.id_number, d.id_type, d.expiry_date, d.is_active,
           epoch_us(d.expiry_date) - epoch_us(TIMESTAMP '2025-12-31 23:59:59') AS us
    FROM citizens c JOIN digital_ids d ON d.citizen_id = c.citizen_id
    WHERE c.status = 'ACTIVE'
)
SELECT digital_id, citizen_id, citizen_name, id_number, id_type, expiry_date,
       CASE WHEN us >= 0 THEN (2 * us + 86400000000) // 172800000000
            ELSE -((-2 * us + 86400000000) // 172800000000) END AS days_to_expiry,
       CASE WHEN expiry_date < TIMESTAMP '2025-12-31 23:59:59' THEN 'EXPIRED'
            WHEN expiry_date < TIMESTAMP '2025-12-31 23:59:59' + INTERVAL 30 DAY
                THEN 'EXPIRING SOON'
            WHEN is_active = 'N' THEN 'INACTIVE'
            ELSE 'ACTIVE' END AS credential_state
FROM j
