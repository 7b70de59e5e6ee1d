-- Every request scored at its own time on the requests strictly before it (time, then key).
WITH counted AS (
    SELECT q.request_id, q.request_date,
           (SELECT count(*) FROM access_requests r
             WHERE r.entity_id = q.entity_id
               AND (r.request_date < q.request_date
                    OR (r.request_date = q.request_date AND r.request_id < q.request_id))
               AND r.request_date >= q.request_date - INTERVAL 1 DAY) AS n_recent,
           (SELECT count(*) FROM access_requests r
             WHERE r.entity_id = q.entity_id AND r.request_status = 'DENIED'
               AND (r.request_date < q.request_date
                    OR (r.request_date = q.request_date AND r.request_id < q.request_id))
               AND r.request_date >= q.request_date - INTERVAL 30 DAY) AS n_denied,
           (SELECT count(DISTINCT r.entity_id) FROM access_requests r
             WHERE r.digital_id = q.digital_id
               AND (r.request_date < q.request_date
                    OR (r.request_date = q.request_date AND r.request_id < q.request_id))
               AND r.request_date >= q.request_date - INTERVAL 7 DAY) AS n_entities
    FROM access_requests q
)
SELECT request_id, n_recent, n_denied, hour(request_date) <= 5 AS is_night, n_entities,
       (3 * least(n_recent, 10) + 6 * least(n_denied, 5)
        + CASE WHEN hour(request_date) <= 5 THEN 20 ELSE 0 END
        + 2 * least(n_entities, 10)) / 100.0 AS risk_score
FROM counted
