-- ACTIVE citizens (exact status) with contact details.
SELECT citizen_id, national_id, first_name || ' ' || last_name AS full_name, email, phone_number,
       date_of_birth, status, registration_date
FROM citizens WHERE status = 'ACTIVE'
