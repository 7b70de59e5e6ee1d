-- Risk at 2025-12-31 23:59:59 for every organisation and credential pair seen in the requests.
WITH pairs AS (SELECT DISTINCT entity_id, digital_id FROM access_requests),
counted AS (
    SELECT p.entity_id, p.digital_id,
           (SELECT count(*) FROM access_requests r WHERE r.entity_id = p.entity_id
              AND r.request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 1 DAY) AS n,
           (SELECT count(*) FROM access_requests r WHERE r.entity_id = p.entity_id
              AND r.request_status = 'DENIED'
              AND r.request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY) AS d,
           (SELECT count(DISTINCT r.entity_id) FROM access_requests r
             WHERE r.digital_id = p.digital_id
              AND r.request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 7 DAY) AS e
    FROM pairs p
)
SELECT entity_id, digital_id,
       (3 * least(n, 10) + 6 * least(d, 5) + 2 * least(e, 10)) / 100.0 AS risk_score
FROM counted
