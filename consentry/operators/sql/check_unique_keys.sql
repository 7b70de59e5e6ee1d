-- Key values held by two or more distinct rows, per table and key column.
SELECT 'citizens' AS table_name, 'citizen_id' AS key_column,
       CAST(citizen_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM citizens) WHERE citizen_id IS NOT NULL
GROUP BY citizen_id HAVING count(*) > 1
UNION ALL
SELECT 'citizens' AS table_name, 'national_id' AS key_column,
       CAST(national_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM citizens) WHERE national_id IS NOT NULL
GROUP BY national_id HAVING count(*) > 1
UNION ALL
SELECT 'citizens' AS table_name, 'email' AS key_column,
       CAST(email AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM citizens) WHERE email IS NOT NULL
GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'digital_ids' AS table_name, 'digital_id' AS key_column,
       CAST(digital_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM digital_ids) WHERE digital_id IS NOT NULL
GROUP BY digital_id HAVING count(*) > 1
UNION ALL
SELECT 'digital_ids' AS table_name, 'id_number' AS key_column,
       CAST(id_number AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM digital_ids) WHERE id_number IS NOT NULL
GROUP BY id_number HAVING count(*) > 1
UNION ALL
SELECT 'data_categories' AS table_name, 'category_id' AS key_column,
       CAST(category_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM data_categories) WHERE category_id IS NOT NULL
GROUP BY category_id HAVING count(*) > 1
UNION ALL
SELECT 'data_categories' AS table_name, 'category_name' AS key_column,
       CAST(category_name AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM data_categories) WHERE category_name IS NOT NULL
GROUP BY category_name HAVING count(*) > 1
UNION ALL
SELECT 'authorized_entities' AS table_name, 'entity_id' AS key_column,
       CAST(entity_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM authorized_entities) WHERE entity_id IS NOT NULL
GROUP BY entity_id HAVING count(*) > 1
UNION ALL
SELECT 'authorized_entities' AS table_name, 'license_number' AS key_column,
       CAST(license_number AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM authorized_entities) WHERE license_number IS NOT NULL
GROUP BY license_number HAVING count(*) > 1
UNION ALL
SELECT 'consent_records' AS table_name, 'consent_id' AS key_column,
       CAST(consent_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM consent_records) WHERE consent_id IS NOT NULL
GROUP BY consent_id HAVING count(*) > 1
UNION ALL
SELECT 'access_requests' AS table_name, 'request_id' AS key_column,
       CAST(request_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM access_requests) WHERE request_id IS NOT NULL
GROUP BY request_id HAVING count(*) > 1
UNION ALL
SELECT 'access_logs' AS table_name, 'log_id' AS key_column,
       CAST(log_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM access_logs) WHERE log_id IS NOT NULL
GROUP BY log_id HAVING count(*) > 1
UNION ALL
SELECT 'alerts' AS table_name, 'alert_id' AS key_column,
       CAST(alert_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM alerts) WHERE alert_id IS NOT NULL
GROUP BY alert_id HAVING count(*) > 1
UNION ALL
SELECT 'holidays' AS table_name, 'holiday_id' AS key_column,
       CAST(holiday_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM holidays) WHERE holiday_id IS NOT NULL
GROUP BY holiday_id HAVING count(*) > 1
UNION ALL
SELECT 'holidays' AS table_name, 'holiday_date' AS key_column,
       CAST(holiday_date AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM holidays) WHERE holiday_date IS NOT NULL
GROUP BY holiday_date HAVING count(*) > 1
UNION ALL
SELECT 'violations' AS table_name, 'violation_id' AS key_column,
       CAST(violation_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM violations) WHERE violation_id IS NOT NULL
GROUP BY violation_id HAVING count(*) > 1
