-- Requests of the 30 days before 2025-12-31 23:59:59 with citizen, approver and approval time.
SELECT r.request_id, r.entity_id, r.request_date, c.first_name || ' ' || c.last_name AS citizen_name,
       r.data_category, r.purpose, r.request_status, r.approved_by, r.approval_date,
       CAST(r.risk_score AS DOUBLE) AS risk_score
FROM access_requests r
JOIN digital_ids d ON d.digital_id = r.digital_id
JOIN citizens c ON c.citizen_id = d.citizen_id
WHERE r.request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY
