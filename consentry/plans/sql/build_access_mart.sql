-- One clean, wide row per request.
SELECT r.request_id, CAST(r.request_date AS DATE) AS access_day, r.entity_id,
       (SELECT nullif(upper(trim(e.entity_type, ' ')), '') FROM authorized_entities e
        WHERE e.entity_id = r.entity_id) AS entity_type,
       (SELECT d.citizen_id FROM digital_ids d WHERE d.digital_id = r.digital_id) AS citizen_id,
       (SELECT min(c.category_id) FROM data_categories c
        WHERE nullif(upper(trim(c.category_name, ' ')), '') = upper(trim(r.data_category, ' '))) AS category_id,
       nullif(upper(trim(r.request_status, ' ')), '') AS request_status,
       CAST(r.risk_score AS DOUBLE) AS risk_score,
       CASE WHEN r.approval_date >= r.request_date
            THEN date_diff('microsecond', r.request_date, r.approval_date) / 3600000000.0 END AS hours_to_review,
       (SELECT count(DISTINCT l.log_id) FROM access_logs l WHERE l.request_id = r.request_id) AS logs,
       (SELECT count(*) FROM alerts a WHERE a.request_id = r.request_id) AS alerts,
       (SELECT count(*) FROM violations v WHERE v.request_id = r.request_id) AS violations
FROM access_requests r
