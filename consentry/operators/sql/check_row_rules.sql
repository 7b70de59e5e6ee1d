-- Stored rows breaking a declared row rule ('' read as NULL; a rule on NULL passes,
-- except not_null), one row per table, first-column value and rule.
WITH citizens_rows AS (
    SELECT DISTINCT citizen_id,
           NULLIF(national_id, '') AS national_id,
           NULLIF(first_name, '') AS first_name,
           NULLIF(last_name, '') AS last_name,
           date_of_birth,
           NULLIF(email, '') AS email,
           NULLIF(phone_number, '') AS phone_number,
           NULLIF(address, '') AS address,
           registration_date,
           NULLIF(status, '') AS status,
           NULLIF(created_by, '') AS created_by,
           created_date,
           NULLIF(modified_by, '') AS modified_by,
           modified_date
    FROM citizens
),
digital_ids_rows AS (
    SELECT DISTINCT digital_id,
           citizen_id,
           NULLIF(id_number, '') AS id_number,
           NULLIF(biometric_hash, '') AS biometric_hash,
           issue_date,
           expiry_date,
           NULLIF(id_type, '') AS id_type,
           security_level,
           NULLIF(is_active, '') AS is_active,
           NULLIF(encryption_key, '') AS encryption_key,
           created_date
    FROM digital_ids
),
data_categories_rows AS (
    SELECT DISTINCT category_id,
           NULLIF(category_name, '') AS category_name,
           NULLIF(description, '') AS description,
           sensitivity_level,
           NULLIF(requires_consent, '') AS requires_consent,
           created_date
    FROM data_categories
),
authorized_entities_rows AS (
    SELECT DISTINCT entity_id,
           NULLIF(entity_name, '') AS entity_name,
           NULLIF(entity_type, '') AS entity_type,
           NULLIF(license_number, '') AS license_number,
           NULLIF(contact_person, '') AS contact_person,
           NULLIF(contact_email, '') AS contact_email,
           NULLIF(contact_phone, '') AS contact_phone,
           authorization_level,
           approved_date,
           expiry_date,
           NULLIF(status, '') AS status,
           created_date
    FROM authorized_entities
),
consent_records_rows AS (
    SELECT DISTINCT consent_id,
           citizen_id,
           data_category_id,
           NULLIF(entity_type, '') AS entity_type,
           NULLIF(consent_status, '') AS consent_status,
           granted_date,
           expiry_date,
           revoked_date,
           NULLIF(consent_level, '') AS consent_level,
           created_date
    FROM consent_records
),
access_requests_rows AS (
    SELECT DISTINCT request_id,
           entity_id,
           digital_id,
           request_date,
           NULLIF(purpose, '') AS purpose,
           NULLIF(data_category, '') AS data_category,
           NULLIF(request_status, '') AS request_status,
           NULLIF(approved_by, '') AS approved_by,
           approval_date,
           access_start_time,
           access_end_time,
           NULLIF(ip_address, '') AS ip_address,
           NULLIF(user_agent, '') AS user_agent,
           risk_score,
           NULLIF(created_by, '') AS created_by
    FROM access_requests
),
access_logs_rows AS (
    SELECT DISTINCT log_id,
           request_id,
           NULLIF(action_type, '') AS action_type,
           action_timestamp,
           NULLIF(action_by, '') AS action_by,
           NULLIF(action_result, '') AS action_result,
           NULLIF(denial_reason, '') AS denial_reason,
           NULLIF(data_accessed, '') AS data_accessed,
           NULLIF(session_id, '') AS session_id,
           NULLIF(ip_address, '') AS ip_address,
           created_date
    FROM access_logs
),
alerts_rows AS (
    SELECT DISTINCT alert_id,
           citizen_id,
           request_id,
           NULLIF(alert_type, '') AS alert_type,
           NULLIF(severity, '') AS severity,
           NULLIF(alert_message, '') AS alert_message,
           alert_date,
           NULLIF(status, '') AS status,
           NULLIF(reviewed_by, '') AS reviewed_by,
           reviewed_date,
           NULLIF(resolution_notes, '') AS resolution_notes
    FROM alerts
),
holidays_rows AS (
    SELECT DISTINCT holiday_id,
           NULLIF(holiday_name, '') AS holiday_name,
           holiday_date,
           NULLIF(holiday_type, '') AS holiday_type,
           NULLIF(is_recurring, '') AS is_recurring,
           created_date
    FROM holidays
),
violations_rows AS (
    SELECT DISTINCT violation_id,
           request_id,
           entity_id,
           NULLIF(violation_type, '') AS violation_type,
           violation_date,
           NULLIF(description, '') AS description,
           penalty_amount,
           NULLIF(reported_to_authority, '') AS reported_to_authority,
           NULLIF(status, '') AS status,
           created_date
    FROM violations
)
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'citizen_id:not_null' AS rule FROM citizens_rows WHERE citizen_id IS NULL
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'national_id:not_null' AS rule FROM citizens_rows WHERE national_id IS NULL
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'first_name:not_null' AS rule FROM citizens_rows WHERE first_name IS NULL
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'last_name:not_null' AS rule FROM citizens_rows WHERE last_name IS NULL
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'date_of_birth:not_null' AS rule FROM citizens_rows WHERE date_of_birth IS NULL
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'email:not_null' AS rule FROM citizens_rows WHERE email IS NULL
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'phone_number:not_null' AS rule FROM citizens_rows WHERE phone_number IS NULL
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'national_id:too_long' AS rule FROM citizens_rows WHERE length(national_id) > 16
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'first_name:too_long' AS rule FROM citizens_rows WHERE length(first_name) > 50
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'last_name:too_long' AS rule FROM citizens_rows WHERE length(last_name) > 50
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'email:too_long' AS rule FROM citizens_rows WHERE length(email) > 100
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'phone_number:too_long' AS rule FROM citizens_rows WHERE length(phone_number) > 15
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'address:too_long' AS rule FROM citizens_rows WHERE length(address) > 200
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'status:too_long' AS rule FROM citizens_rows WHERE length(status) > 20
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'created_by:too_long' AS rule FROM citizens_rows WHERE length(created_by) > 50
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'modified_by:too_long' AS rule FROM citizens_rows WHERE length(modified_by) > 50
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'status:domain' AS rule FROM citizens_rows WHERE status NOT IN ('ACTIVE', 'SUSPENDED', 'INACTIVE')
UNION
SELECT 'citizens' AS table_name, citizen_id AS row_key, 'email:pattern' AS rule FROM citizens_rows WHERE NOT regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z')
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'digital_id:not_null' AS rule FROM digital_ids_rows WHERE digital_id IS NULL
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'citizen_id:not_null' AS rule FROM digital_ids_rows WHERE citizen_id IS NULL
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'id_number:not_null' AS rule FROM digital_ids_rows WHERE id_number IS NULL
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'biometric_hash:not_null' AS rule FROM digital_ids_rows WHERE biometric_hash IS NULL
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'issue_date:not_null' AS rule FROM digital_ids_rows WHERE issue_date IS NULL
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'expiry_date:not_null' AS rule FROM digital_ids_rows WHERE expiry_date IS NULL
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'id_type:not_null' AS rule FROM digital_ids_rows WHERE id_type IS NULL
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'encryption_key:not_null' AS rule FROM digital_ids_rows WHERE encryption_key IS NULL
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'id_number:too_long' AS rule FROM digital_ids_rows WHERE length(id_number) > 20
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'biometric_hash:too_long' AS rule FROM digital_ids_rows WHERE length(biometric_hash) > 256
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'id_type:too_long' AS rule FROM digital_ids_rows WHERE length(id_type) > 30
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'is_active:too_long' AS rule FROM digital_ids_rows WHERE length(is_active) > 1
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'encryption_key:too_long' AS rule FROM digital_ids_rows WHERE length(encryption_key) > 128
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'id_type:domain' AS rule FROM digital_ids_rows WHERE id_type NOT IN ('NATIONAL', 'PASSPORT', 'REFUGEE')
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'is_active:domain' AS rule FROM digital_ids_rows WHERE is_active NOT IN ('Y', 'N')
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'security_level:range' AS rule FROM digital_ids_rows WHERE security_level NOT BETWEEN 1 AND 5
UNION
SELECT 'digital_ids' AS table_name, digital_id AS row_key, 'expiry_date:order' AS rule FROM digital_ids_rows WHERE NOT (expiry_date > issue_date)
UNION
SELECT 'data_categories' AS table_name, category_id AS row_key, 'category_id:not_null' AS rule FROM data_categories_rows WHERE category_id IS NULL
UNION
SELECT 'data_categories' AS table_name, category_id AS row_key, 'category_name:not_null' AS rule FROM data_categories_rows WHERE category_name IS NULL
UNION
SELECT 'data_categories' AS table_name, category_id AS row_key, 'sensitivity_level:not_null' AS rule FROM data_categories_rows WHERE sensitivity_level IS NULL
UNION
SELECT 'data_categories' AS table_name, category_id AS row_key, 'category_name:too_long' AS rule FROM data_categories_rows WHERE length(category_name) > 50
UNION
SELECT 'data_categories' AS table_name, category_id AS row_key, 'description:too_long' AS rule FROM data_categories_rows WHERE length(description) > 200
UNION
SELECT 'data_categories' AS table_name, category_id AS row_key, 'requires_consent:too_long' AS rule FROM data_categories_rows WHERE length(requires_consent) > 1
UNION
SELECT 'data_categories' AS table_name, category_id AS row_key, 'requires_consent:domain' AS rule FROM data_categories_rows WHERE requires_consent NOT IN ('Y', 'N')
UNION
SELECT 'data_categories' AS table_name, category_id AS row_key, 'sensitivity_level:range' AS rule FROM data_categories_rows WHERE sensitivity_level NOT BETWEEN 1 AND 5
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'entity_id:not_null' AS rule FROM authorized_entities_rows WHERE entity_id IS NULL
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'entity_name:not_null' AS rule FROM authorized_entities_rows WHERE entity_name IS NULL
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'entity_type:not_null' AS rule FROM authorized_entities_rows WHERE entity_type IS NULL
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'license_number:not_null' AS rule FROM authorized_entities_rows WHERE license_number IS NULL
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'contact_person:not_null' AS rule FROM authorized_entities_rows WHERE contact_person IS NULL
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'contact_email:not_null' AS rule FROM authorized_entities_rows WHERE contact_email IS NULL
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'contact_phone:not_null' AS rule FROM authorized_entities_rows WHERE contact_phone IS NULL
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'entity_name:too_long' AS rule FROM authorized_entities_rows WHERE length(entity_name) > 100
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'entity_type:too_long' AS rule FROM authorized_entities_rows WHERE length(entity_type) > 30
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'license_number:too_long' AS rule FROM authorized_entities_rows WHERE length(license_number) > 50
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'contact_person:too_long' AS rule FROM authorized_entities_rows WHERE length(contact_person) > 100
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'contact_email:too_long' AS rule FROM authorized_entities_rows WHERE length(contact_email) > 100
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'contact_phone:too_long' AS rule FROM authorized_entities_rows WHERE length(contact_phone) > 15
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'status:too_long' AS rule FROM authorized_entities_rows WHERE length(status) > 20
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'entity_type:domain' AS rule FROM authorized_entities_rows WHERE entity_type NOT IN ('GOVERNMENT', 'BANK', 'HOSPITAL', 'INSURANCE', 'TELECOM', 'OTHER')
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'status:domain' AS rule FROM authorized_entities_rows WHERE status NOT IN ('ACTIVE', 'SUSPENDED', 'REVOKED')
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'authorization_level:range' AS rule FROM authorized_entities_rows WHERE authorization_level NOT BETWEEN 1 AND 3
UNION
SELECT 'authorized_entities' AS table_name, entity_id AS row_key, 'expiry_date:order' AS rule FROM authorized_entities_rows WHERE NOT (expiry_date > approved_date)
UNION
SELECT 'consent_records' AS table_name, consent_id AS row_key, 'consent_id:not_null' AS rule FROM consent_records_rows WHERE consent_id IS NULL
UNION
SELECT 'consent_records' AS table_name, consent_id AS row_key, 'citizen_id:not_null' AS rule FROM consent_records_rows WHERE citizen_id IS NULL
UNION
SELECT 'consent_records' AS table_name, consent_id AS row_key, 'data_category_id:not_null' AS rule FROM consent_records_rows WHERE data_category_id IS NULL
UNION
SELECT 'consent_records' AS table_name, consent_id AS row_key, 'entity_type:too_long' AS rule FROM consent_records_rows WHERE length(entity_type) > 30
UNION
SELECT 'consent_records' AS table_name, consent_id AS row_key, 'consent_status:too_long' AS rule FROM consent_records_rows WHERE length(consent_status) > 20
UNION
SELECT 'consent_records' AS table_name, consent_id AS row_key, 'consent_level:too_long' AS rule FROM consent_records_rows WHERE length(consent_level) > 20
UNION
SELECT 'consent_records' AS table_name, consent_id AS row_key, 'consent_status:domain' AS rule FROM consent_records_rows WHERE consent_status NOT IN ('GRANTED', 'REVOKED', 'EXPIRED')
UNION
SELECT 'consent_records' AS table_name, consent_id AS row_key, 'consent_level:domain' AS rule FROM consent_records_rows WHERE consent_level NOT IN ('FULL', 'PARTIAL', 'RESTRICTED')
UNION
SELECT 'access_requests' AS table_name, request_id AS row_key, 'request_id:not_null' AS rule FROM access_requests_rows WHERE request_id IS NULL
UNION
SELECT 'access_requests' AS table_name, request_id AS row_key, 'entity_id:not_null' AS rule FROM access_requests_rows WHERE entity_id IS NULL
UNION
SELECT 'access_requests' AS table_name, request_id AS row_key, 'digital_id:not_null' AS rule FROM access_requests_rows WHERE digital_id IS NULL
UNION
SELECT 'access_requests' AS table_name, request_id AS row_key, 'request_date:not_null' AS rule FROM access_requests_rows WHERE request_date IS NULL
UNION
SELECT 'access_requests' AS table_name, request_id AS row_key, 'purpose:not_null' AS rule FROM access_requests_rows WHERE purpose IS NULL
UNION
SELECT 'access_requests' AS table_name, request_id AS row_key, 'data_category:not_null' AS rule FROM access_requests_rows WHERE data_category IS NULL
UNION
SELECT 'access_requests' AS table_name, request_id AS row_key, 'purpose:too_long' AS rule FROM access_requests_rows WHERE length(purpose) > 500
UNION
SELECT 'access_requests' AS table_name, request_id AS row_key, 'data_category:too_long' AS rule FROM access_requests_rows WHERE length(data_category) > 50
UNION
SELECT 'access_requests' AS table_name, request_id AS row_key, 'request_status:too_long' AS rule FROM access_requests_rows WHERE length(request_status) > 20
UNION
SELECT 'access_requests' AS table_name, request_id AS row_key, 'approved_by:too_long' AS rule FROM access_requests_rows WHERE length(approved_by) > 50
UNION
SELECT 'access_requests' AS table_name, request_id AS row_key, 'ip_address:too_long' AS rule FROM access_requests_rows WHERE length(ip_address) > 45
UNION
SELECT 'access_requests' AS table_name, request_id AS row_key, 'user_agent:too_long' AS rule FROM access_requests_rows WHERE length(user_agent) > 200
UNION
SELECT 'access_requests' AS table_name, request_id AS row_key, 'created_by:too_long' AS rule FROM access_requests_rows WHERE length(created_by) > 50
UNION
SELECT 'access_requests' AS table_name, request_id AS row_key, 'request_status:domain' AS rule FROM access_requests_rows WHERE request_status NOT IN ('PENDING', 'APPROVED', 'DENIED', 'EXPIRED')
UNION
SELECT 'access_requests' AS table_name, request_id AS row_key, 'risk_score:range' AS rule FROM access_requests_rows WHERE risk_score NOT BETWEEN 0 AND 1
UNION
SELECT 'access_requests' AS table_name, request_id AS row_key, 'access_end_time:order' AS rule FROM access_requests_rows WHERE NOT (access_end_time > access_start_time)
UNION
SELECT 'access_logs' AS table_name, log_id AS row_key, 'log_id:not_null' AS rule FROM access_logs_rows WHERE log_id IS NULL
UNION
SELECT 'access_logs' AS table_name, log_id AS row_key, 'action_type:not_null' AS rule FROM access_logs_rows WHERE action_type IS NULL
UNION
SELECT 'access_logs' AS table_name, log_id AS row_key, 'action_timestamp:not_null' AS rule FROM access_logs_rows WHERE action_timestamp IS NULL
UNION
SELECT 'access_logs' AS table_name, log_id AS row_key, 'action_by:not_null' AS rule FROM access_logs_rows WHERE action_by IS NULL
UNION
SELECT 'access_logs' AS table_name, log_id AS row_key, 'action_result:not_null' AS rule FROM access_logs_rows WHERE action_result IS NULL
UNION
SELECT 'access_logs' AS table_name, log_id AS row_key, 'action_type:too_long' AS rule FROM access_logs_rows WHERE length(action_type) > 20
UNION
SELECT 'access_logs' AS table_name, log_id AS row_key, 'action_by:too_long' AS rule FROM access_logs_rows WHERE length(action_by) > 50
UNION
SELECT 'access_logs' AS table_name, log_id AS row_key, 'action_result:too_long' AS rule FROM access_logs_rows WHERE length(action_result) > 20
UNION
SELECT 'access_logs' AS table_name, log_id AS row_key, 'denial_reason:too_long' AS rule FROM access_logs_rows WHERE length(denial_reason) > 200
UNION
SELECT 'access_logs' AS table_name, log_id AS row_key, 'session_id:too_long' AS rule FROM access_logs_rows WHERE length(session_id) > 50
UNION
SELECT 'access_logs' AS table_name, log_id AS row_key, 'ip_address:too_long' AS rule FROM access_logs_rows WHERE length(ip_address) > 45
UNION
SELECT 'access_logs' AS table_name, log_id AS row_key, 'action_type:domain' AS rule FROM access_logs_rows WHERE action_type NOT IN ('VIEW', 'DOWNLOAD', 'MODIFY', 'DELETE', 'ATTEMPT')
UNION
SELECT 'access_logs' AS table_name, log_id AS row_key, 'action_result:domain' AS rule FROM access_logs_rows WHERE action_result NOT IN ('SUCCESS', 'DENIED', 'ERROR')
UNION
SELECT 'alerts' AS table_name, alert_id AS row_key, 'alert_id:not_null' AS rule FROM alerts_rows WHERE alert_id IS NULL
UNION
SELECT 'alerts' AS table_name, alert_id AS row_key, 'alert_type:not_null' AS rule FROM alerts_rows WHERE alert_type IS NULL
UNION
SELECT 'alerts' AS table_name, alert_id AS row_key, 'alert_message:not_null' AS rule FROM alerts_rows WHERE alert_message IS NULL
UNION
SELECT 'alerts' AS table_name, alert_id AS row_key, 'alert_type:too_long' AS rule FROM alerts_rows WHERE length(alert_type) > 30
UNION
SELECT 'alerts' AS table_name, alert_id AS row_key, 'severity:too_long' AS rule FROM alerts_rows WHERE length(severity) > 10
UNION
SELECT 'alerts' AS table_name, alert_id AS row_key, 'alert_message:too_long' AS rule FROM alerts_rows WHERE length(alert_message) > 500
UNION
SELECT 'alerts' AS table_name, alert_id AS row_key, 'status:too_long' AS rule FROM alerts_rows WHERE length(status) > 20
UNION
SELECT 'alerts' AS table_name, alert_id AS row_key, 'reviewed_by:too_long' AS rule FROM alerts_rows WHERE length(reviewed_by) > 50
UNION
SELECT 'alerts' AS table_name, alert_id AS row_key, 'resolution_notes:too_long' AS rule FROM alerts_rows WHERE length(resolution_notes) > 500
UNION
SELECT 'alerts' AS table_name, alert_id AS row_key, 'alert_type:domain' AS rule FROM alerts_rows WHERE alert_type NOT IN ('SUSPICIOUS_ACCESS', 'UNAUTHORIZED_ATTEMPT', 'CONSENT_VIOLATION', 'DATA_BREACH', 'UNUSUAL_PATTERN')
UNION
SELECT 'alerts' AS table_name, alert_id AS row_key, 'severity:domain' AS rule FROM alerts_rows WHERE severity NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
UNION
SELECT 'alerts' AS table_name, alert_id AS row_key, 'status:domain' AS rule FROM alerts_rows WHERE status NOT IN ('NEW', 'REVIEWED', 'RESOLVED', 'FALSE_POSITIVE')
UNION
SELECT 'holidays' AS table_name, holiday_id AS row_key, 'holiday_id:not_null' AS rule FROM holidays_rows WHERE holiday_id IS NULL
UNION
SELECT 'holidays' AS table_name, holiday_id AS row_key, 'holiday_name:not_null' AS rule FROM holidays_rows WHERE holiday_name IS NULL
UNION
SELECT 'holidays' AS table_name, holiday_id AS row_key, 'holiday_date:not_null' AS rule FROM holidays_rows WHERE holiday_date IS NULL
UNION
SELECT 'holidays' AS table_name, holiday_id AS row_key, 'holiday_name:too_long' AS rule FROM holidays_rows WHERE length(holiday_name) > 100
UNION
SELECT 'holidays' AS table_name, holiday_id AS row_key, 'holiday_type:too_long' AS rule FROM holidays_rows WHERE length(holiday_type) > 20
UNION
SELECT 'holidays' AS table_name, holiday_id AS row_key, 'is_recurring:too_long' AS rule FROM holidays_rows WHERE length(is_recurring) > 1
UNION
SELECT 'holidays' AS table_name, holiday_id AS row_key, 'holiday_type:domain' AS rule FROM holidays_rows WHERE holiday_type NOT IN ('PUBLIC', 'RELIGIOUS', 'NATIONAL')
UNION
SELECT 'holidays' AS table_name, holiday_id AS row_key, 'is_recurring:domain' AS rule FROM holidays_rows WHERE is_recurring NOT IN ('Y', 'N')
UNION
SELECT 'violations' AS table_name, violation_id AS row_key, 'violation_id:not_null' AS rule FROM violations_rows WHERE violation_id IS NULL
UNION
SELECT 'violations' AS table_name, violation_id AS row_key, 'violation_type:not_null' AS rule FROM violations_rows WHERE violation_type IS NULL
UNION
SELECT 'violations' AS table_name, violation_id AS row_key, 'description:not_null' AS rule FROM violations_rows WHERE description IS NULL
UNION
SELECT 'violations' AS table_name, violation_id AS row_key, 'violation_type:too_long' AS rule FROM violations_rows WHERE length(violation_type) > 50
UNION
SELECT 'violations' AS table_name, violation_id AS row_key, 'description:too_long' AS rule FROM violations_rows WHERE length(description) > 500
UNION
SELECT 'violations' AS table_name, violation_id AS row_key, 'reported_to_authority:too_long' AS rule FROM violations_rows WHERE length(reported_to_authority) > 1
UNION
SELECT 'violations' AS table_name, violation_id AS row_key, 'status:too_long' AS rule FROM violations_rows WHERE length(status) > 20
UNION
SELECT 'violations' AS table_name, violation_id AS row_key, 'violation_type:domain' AS rule FROM violations_rows WHERE violation_type NOT IN ('UNAUTHORIZED_ACCESS', 'CONSENT_BREACH', 'TIME_VIOLATION', 'DATA_MISUSE', 'EXCESSIVE_ACCESS')
UNION
SELECT 'violations' AS table_name, violation_id AS row_key, 'reported_to_authority:domain' AS rule FROM violations_rows WHERE reported_to_authority NOT IN ('Y', 'N')
UNION
SELECT 'violations' AS table_name, violation_id AS row_key, 'status:domain' AS rule FROM violations_rows WHERE status NOT IN ('INVESTIGATING', 'CONFIRMED', 'DISMISSED')
