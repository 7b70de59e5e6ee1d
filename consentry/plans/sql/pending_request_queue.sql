-- The first 100 PENDING requests: unscored first, then highest risk, then oldest.
SELECT CAST(row_number() OVER (ORDER BY r.risk_score DESC NULLS FIRST, r.request_date,
                                        r.request_id) AS INTEGER) AS queue_position,
       r.request_id, e.entity_name, r.data_category, r.request_date,
       CAST(r.risk_score AS DOUBLE) AS risk_score
FROM access_requests r JOIN authorized_entities e ON e.entity_id = r.entity_id
WHERE r.request_status = 'PENDING'
QUALIFY queue_position <= 100
