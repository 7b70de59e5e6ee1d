-- Child rows whose non-NULL reference has no parent, on the ten declared foreign keys.
SELECT DISTINCT 'digital_ids' AS table_name, c.digital_id AS row_key,
       'citizen_id' AS fk_column, c.citizen_id AS missing_value
FROM digital_ids c WHERE c.citizen_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM citizens p WHERE p.citizen_id = c.citizen_id)
UNION ALL
SELECT DISTINCT 'consent_records' AS table_name, c.consent_id AS row_key,
       'citizen_id' AS fk_column, c.citizen_id AS missing_value
FROM consent_records c WHERE c.citizen_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM citizens p WHERE p.citizen_id = c.citizen_id)
UNION ALL
SELECT DISTINCT 'consent_records' AS table_name, c.consent_id AS row_key,
       'data_category_id' AS fk_column, c.data_category_id AS missing_value
FROM consent_records c WHERE c.data_category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM data_categories p WHERE p.category_id = c.data_category_id)
UNION ALL
SELECT DISTINCT 'access_requests' AS table_name, c.request_id AS row_key,
       'entity_id' AS fk_column, c.entity_id AS missing_value
FROM access_requests c WHERE c.entity_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM authorized_entities p WHERE p.entity_id = c.entity_id)
UNION ALL
SELECT DISTINCT 'access_requests' AS table_name, c.request_id AS row_key,
       'digital_id' AS fk_column, c.digital_id AS missing_value
FROM access_requests c WHERE c.digital_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM digital_ids p WHERE p.digital_id = c.digital_id)
UNION ALL
SELECT DISTINCT 'access_logs' AS table_name, c.log_id AS row_key,
       'request_id' AS fk_column, c.request_id AS missing_value
FROM access_logs c WHERE c.request_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM access_requests p WHERE p.request_id = c.request_id)
UNION ALL
SELECT DISTINCT 'alerts' AS table_name, c.alert_id AS row_key,
       'citizen_id' AS fk_column, c.citizen_id AS missing_value
FROM alerts c WHERE c.citizen_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM citizens p WHERE p.citizen_id = c.citizen_id)
UNION ALL
SELECT DISTINCT 'alerts' AS table_name, c.alert_id AS row_key,
       'request_id' AS fk_column, c.request_id AS missing_value
FROM alerts c WHERE c.request_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM access_requests p WHERE p.request_id = c.request_id)
UNION ALL
SELECT DISTINCT 'violations' AS table_name, c.violation_id AS row_key,
       'request_id' AS fk_column, c.request_id AS missing_value
FROM violations c WHERE c.request_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM access_requests p WHERE p.request_id = c.request_id)
UNION ALL
SELECT DISTINCT 'violations' AS table_name, c.violation_id AS row_key,
       'entity_id' AS fk_column, c.entity_id AS missing_value
FROM violations c WHERE c.entity_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM authorized_entities p WHERE p.entity_id = c.entity_id)
