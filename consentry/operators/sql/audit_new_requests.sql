-- The ATTEMPT log each stored request should have.
SELECT request_id, 'ATTEMPT' AS action_type, request_date AS action_timestamp,
       created_by AS action_by,
       CASE WHEN request_status IN ('APPROVED', 'PENDING') THEN 'SUCCESS'
            WHEN request_status IN ('DENIED', 'EXPIRED') THEN 'DENIED'
            ELSE 'ERROR' END AS action_result,
       ip_address
FROM access_requests
