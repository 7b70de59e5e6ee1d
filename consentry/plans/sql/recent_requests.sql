-- Requests of the seven days before 2025-12-31 23:59:59 with organisation and citizen.
SELECT r.request_id, r.request_date, e.entity_name, c.first_name || ' ' || c.last_name AS citizen_name,
       r.data_category, r.request_status, CAST(r.risk_score AS DOUBLE) AS risk_score,
       CASE WHEN r.risk_score >= 0.70 THEN 'HIGH' WHEN r.risk_score >= 0.40 THEN 'MODERATE'
            ELSE 'LOW' END AS risk_band
FROM access_requests r
JOIN authorized_entities e ON e.entity_id = r.entity_id
JOIN digital_ids d ON d.digital_id = r.digital_id
JOIN citizens c ON c.citizen_id = d.citizen_id
WHERE r.request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 7 DAY
