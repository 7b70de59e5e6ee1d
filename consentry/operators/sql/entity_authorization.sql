-- Authorization verdict at 2025-12-31 23:59:59 for every organisation named in the request feed.
WITH named AS (SELECT DISTINCT entity_id FROM request_commands WHERE entity_id IS NOT NULL)
SELECT n.entity_id,
       CASE WHEN e.entity_id IS NULL THEN 'NOT_FOUND'
            WHEN e.status IS NOT NULL AND e.status <> 'ACTIVE' THEN e.status
            WHEN e.expiry_date IS NOT NULL AND e.expiry_date < TIMESTAMP '2025-12-31 23:59:59'
                THEN 'EXPIRED'
            ELSE 'VALID' END AS verdict
FROM named n LEFT JOIN authorized_entities e ON e.entity_id = n.entity_id
