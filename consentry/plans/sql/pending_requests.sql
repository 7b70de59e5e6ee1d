-- PENDING requests with organisation, citizen and hours pending at 2025-12-31 23:59:59 (1 place).
WITH p AS (
    SELECT r.request_id, r.request_date, e.entity_name,
           c.first_name || ' ' || c.last_name AS citizen_name, r.data_category, r.purpose,
           CAST(r.risk_score AS DOUBLE) AS risk_score,
           epoch_us(TIMESTAMP '2025-12-31 23:59:59') - epoch_us(r.request_date) AS us
    FROM access_requests r
    JOIN authorized_entities e ON e.entity_id = r.entity_id
    JOIN digital_ids d ON d.digital_id = r.digital_id
    JOIN citizens c ON c.citizen_id = d.citizen_id
    WHERE r.request_status = 'PENDING'
)
SELECT request_id, request_date, entity_name, citizen_name, data_category, purpose, risk_score,
       CASE WHEN us >= 0 THEN ((2 * us + 360000000) // 720000000) / 10.0
            ELSE -((-2 * us + 360000000) // 720000000) / 10.0 END AS hours_pending
FROM p
