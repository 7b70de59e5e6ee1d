-- ACTIVE organisations with an expiry date: unrounded days left and an urgency state.
SELECT entity_id, entity_name, entity_type, license_number, expiry_date,
       (epoch_us(expiry_date) - epoch_us(TIMESTAMP '2025-12-31 23:59:59')) / 86400000000.0
           AS days_left,
       CASE WHEN days_left < 0 THEN 'EXPIRED' WHEN days_left <= 7 THEN 'URGENT'
            WHEN days_left <= 30 THEN 'WARNING' ELSE 'OK' END AS expiry_state
FROM authorized_entities WHERE status = 'ACTIVE' AND expiry_date IS NOT NULL
