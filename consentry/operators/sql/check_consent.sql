-- For every request, the status of its citizen's latest consent for the requested category.
WITH probe AS (
    SELECT r.request_id, d.citizen_id, k.category_id
    FROM access_requests r
    LEFT JOIN digital_ids d ON d.digital_id = r.digital_id
    LEFT JOIN data_categories k ON k.category_name = r.data_category
), latest AS (
    SELECT p.request_id, c.consent_status, c.expiry_date,
           row_number() OVER (PARTITION BY p.request_id
                              ORDER BY c.granted_date DESC NULLS LAST, c.consent_id DESC) AS k
    FROM probe p JOIN consent_records c
      ON c.citizen_id = p.citizen_id AND c.data_category_id = p.category_id
)
SELECT p.request_id,
       CASE WHEN l.request_id IS NULL THEN 'NOT_FOUND'
            WHEN l.consent_status = 'GRANTED' AND l.expiry_date < TIMESTAMP '2025-12-31 23:59:59'
                THEN 'EXPIRED'
            ELSE l.consent_status END AS consent_status
FROM probe p LEFT JOIN latest l ON l.request_id = p.request_id AND l.k = 1
