-- Every citizen with each credential they hold; citizens without one appear once.
SELECT c.citizen_id, c.national_id, c.first_name || ' ' || c.last_name AS full_name, c.email,
       c.status, d.digital_id, d.id_number, d.id_type, d.issue_date, d.expiry_date, d.is_active
FROM citizens c LEFT JOIN digital_ids d ON d.citizen_id = c.citizen_id
