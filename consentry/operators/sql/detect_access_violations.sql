WITH accesses AS (
  SELECT DISTINCT l.log_id, l.action_timestamp AS t, r.*, d.citizen_id
  FROM access_logs l JOIN access_requests r ON r.request_id = l.request_id
  LEFT JOIN digital_ids d ON d.digital_id = r.digital_id
  WHERE l.action_type IN ('VIEW', 'DOWNLOAD') AND l.action_result = 'SUCCESS'),
breaches AS (
  SELECT *, 'UNAUTHORIZED_ACCESS' AS violation_type FROM accesses
  WHERE request_status IS DISTINCT FROM 'APPROVED'
  UNION ALL
  SELECT *, 'TIME_VIOLATION' FROM accesses WHERE t < access_start_time OR t > access_end_time
  UNION ALL
  SELECT *, 'CONSENT_BREACH' FROM accesses a WHERE NOT EXISTS (
    SELECT 1 FROM consent_records c JOIN data_categories k ON k.category_id = c.data_category_id
    WHERE c.citizen_id = a.citizen_id AND k.category_name = a.data_category AND c.granted_date <= a.t
      AND (c.expiry_date IS NULL OR c.expiry_date >= a.t) AND (c.revoked_date IS NULL OR c.revoked_date > a.t)
      AND NOT coalesce(c.consent_status = 'REVOKED' AND c.revoked_date IS NULL, FALSE)
      AND NOT coalesce(c.consent_status = 'EXPIRED' AND (c.expiry_date IS NULL
                       OR c.expiry_date > TIMESTAMP '2025-12-31 23:59:59'), FALSE)))
SELECT request_id, violation_type, entity_id, count(*) AS accesses, min(t) AS first_access, max(t) AS last_access,
       EXISTS (SELECT 1 FROM violations v WHERE v.request_id = b.request_id
               AND v.violation_type = b.violation_type) AS recorded
FROM breaches b GROUP BY request_id, violation_type, entity_id
