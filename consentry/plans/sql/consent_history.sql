-- Every consent with citizen, category and a sentence describing its state.
SELECT k.consent_id, k.citizen_id, c.first_name || ' ' || c.last_name AS citizen_name,
       g.category_name, k.entity_type, k.consent_status, k.consent_level, k.granted_date,
       k.expiry_date, k.revoked_date,
       CASE k.consent_status
            WHEN 'GRANTED' THEN 'Active consent'
            WHEN 'REVOKED' THEN 'Revoked on '
                 || coalesce(upper(strftime(k.revoked_date, '%d-%b-%Y')), '')
            WHEN 'EXPIRED' THEN 'Expired on '
                 || coalesce(upper(strftime(k.expiry_date, '%d-%b-%Y')), '')
       END AS status_detail
FROM consent_records k
JOIN citizens c ON c.citizen_id = k.citizen_id
JOIN data_categories g ON g.category_id = k.data_category_id
