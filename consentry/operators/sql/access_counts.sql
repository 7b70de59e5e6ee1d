-- Requests per organisation in the 30 days before 2025-12-31 23:59:59, 0 when none.
SELECT e.entity_id,
       (SELECT count(*) FROM access_requests r WHERE r.entity_id = e.entity_id
          AND r.request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY) AS access_count
FROM authorized_entities e
