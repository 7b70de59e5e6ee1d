-- Every citizen with each credential number and its active flag.
SELECT c.citizen_id, c.first_name || ' ' || c.last_name AS full_name, c.national_id, c.email,
       c.phone_number, c.status, d.digital_id, d.id_number, d.is_active
FROM citizens c LEFT JOIN digital_ids d ON d.citizen_id = c.citizen_id
