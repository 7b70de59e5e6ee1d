-- Violations still under investigation with their organisation.
SELECT v.violation_id, e.entity_name, e.entity_type, v.violation_type, v.violation_date,
       v.description, CAST(v.penalty_amount AS DOUBLE) AS penalty_amount,
       v.reported_to_authority
FROM violations v JOIN authorized_entities e ON e.entity_id = v.entity_id
WHERE v.status = 'INVESTIGATING'
