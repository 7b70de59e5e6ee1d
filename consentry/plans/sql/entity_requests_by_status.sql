-- Every request numbered within its organisation and stored status, newest first.
SELECT entity_id, request_status,
       CAST(row_number() OVER (PARTITION BY entity_id, request_status
                               ORDER BY request_date DESC, request_id DESC) AS INTEGER)
           AS position,
       request_id, request_date, data_category, CAST(risk_score AS DOUBLE) AS risk_score
FROM access_requests
