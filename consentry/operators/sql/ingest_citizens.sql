-- The citizens extract with '' as NULL, one row per distinct row, declared defaults filled
-- (clock 2025-12-31 23:59:59, loader as the acting user).
WITH d AS (
    SELECT DISTINCT citizen_id, NULLIF(national_id, '') AS national_id,
           NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
           date_of_birth, NULLIF(email, '') AS email, NULLIF(phone_number, '') AS phone_number,
           NULLIF(address, '') AS address, registration_date, NULLIF(status, '') AS status,
           NULLIF(created_by, '') AS created_by, created_date,
           NULLIF(modified_by, '') AS modified_by, modified_date
    FROM citizens
)
SELECT citizen_id, national_id, first_name, last_name, date_of_birth, email, phone_number,
       address, coalesce(registration_date, TIMESTAMP '2025-12-31 23:59:59') AS registration_date,
       coalesce(status, 'ACTIVE') AS status, coalesce(created_by, 'loader') AS created_by,
       coalesce(created_date, TIMESTAMP '2025-12-31 23:59:59') AS created_date, modified_by,
       modified_date
FROM d
