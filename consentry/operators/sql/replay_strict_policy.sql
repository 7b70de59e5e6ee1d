-- Whether each request had a valid credential and a consent that held, given to anyone or to its organisation's type.
WITH asked AS (
    SELECT r.request_id, r.request_date, d.citizen_id, c.category_id, e.entity_type,
           coalesce(r.request_date BETWEEN d.issue_date AND d.expiry_date, false) AS credential_valid
    FROM access_requests r
    LEFT JOIN digital_ids d ON d.digital_id = r.digital_id
    LEFT JOIN data_categories c ON c.category_name = r.data_category
    LEFT JOIN authorized_entities e ON e.entity_id = r.entity_id
),
given AS (
    SELECT a.request_id, k.granted_date, k.consent_id, k.entity_type IS NULL OR k.entity_type = a.entity_type AS own_type,
           coalesce(k.expiry_date >= a.request_date, true) AND coalesce(k.revoked_date > a.request_date, true)
           AND NOT (k.consent_status IS NOT DISTINCT FROM 'REVOKED' AND k.revoked_date IS NULL)
           AND NOT (k.consent_status IS NOT DISTINCT FROM 'EXPIRED'
                    AND (k.expiry_date IS NULL OR k.expiry_date > TIMESTAMP '2025-12-31 23:59:59')) AS holds
    FROM asked a JOIN consent_records k ON k.citizen_id = a.citizen_id AND k.data_category_id = a.category_id
                                       AND k.granted_date <= a.request_date
),
any_type AS (
    SELECT request_id, holds FROM given
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY granted_date DESC, consent_id DESC) = 1
),
own_type AS (
    SELECT request_id, holds FROM given WHERE own_type
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY granted_date DESC, consent_id DESC) = 1
)
SELECT a.request_id, a.credential_valid, coalesce(t.holds, false) AS consent_any_type,
       coalesce(o.holds, false) AS consent_own_type
FROM asked a LEFT JOIN any_type t ON t.request_id = a.request_id LEFT JOIN own_type o ON o.request_id = a.request_id
