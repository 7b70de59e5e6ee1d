-- GRANTED consents whose expiry is before 2025-12-31 23:59:59.
SELECT consent_id, citizen_id, data_category_id, expiry_date FROM consent_records
WHERE consent_status = 'GRANTED' AND expiry_date < TIMESTAMP '2025-12-31 23:59:59'
