-- Consents per data category by stored status, with the grant rate (1 place, half away from zero).
SELECT k.category_name, count(*) AS total,
       count(*) FILTER (WHERE c.consent_status = 'GRANTED') AS granted,
       count(*) FILTER (WHERE c.consent_status = 'REVOKED') AS revoked,
       count(*) FILTER (WHERE c.consent_status = 'EXPIRED') AS expired,
       ((2000 * count(*) FILTER (WHERE c.consent_status = 'GRANTED') + count(*))
         // (2 * count(*))) / 10.0 AS grant_rate
FROM consent_records c JOIN data_categories k ON k.category_id = c.data_category_id
GROUP BY k.category_id, k.category_name
