-- PENDING requests with risk at or above 0.70, with organisation, citizen and priority.
SELECT r.request_id, r.request_date, e.entity_name, e.entity_type,
       c.first_name || ' ' || c.last_name AS citizen_name, c.national_id, r.data_category,
       r.purpose, CAST(r.risk_score AS DOUBLE) AS risk_score,
       CASE WHEN r.risk_score >= 0.90 THEN 'CRITICAL' ELSE 'HIGH' END AS priority
FROM access_requests r
JOIN authorized_entities e ON e.entity_id = r.entity_id
JOIN digital_ids d ON d.digital_id = r.digital_id
JOIN citizens c ON c.citizen_id = d.citizen_id
WHERE r.request_status = 'PENDING' AND r.risk_score >= 0.70
