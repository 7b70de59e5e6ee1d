-- Per citizen, the organisations that asked about them in the 365 days before 2025-12-31 23:59:59.
SELECT c.citizen_id, e.entity_name, e.entity_type, count(*) AS request_count,
       max(r.request_date) AS last_request,
       array_to_string(list_sort(list_distinct(list(r.data_category))), ', ') AS categories,
       count(*) FILTER (WHERE r.request_status = 'APPROVED') AS approved,
       count(*) FILTER (WHERE r.request_status = 'DENIED') AS denied
FROM access_requests r
JOIN digital_ids d ON d.digital_id = r.digital_id
JOIN citizens c ON c.citizen_id = d.citizen_id
JOIN authorized_entities e ON e.entity_id = r.entity_id
WHERE r.request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 365 DAY
GROUP BY c.citizen_id, e.entity_name, e.entity_type
