-- One row on how widely ACTIVE citizens have given consent.
WITH j AS (
    SELECT a.citizen_id, c.consent_id, c.consent_status
    FROM citizens a LEFT JOIN consent_records c ON c.citizen_id = a.citizen_id
    WHERE a.status = 'ACTIVE'
), t AS (
    SELECT count(DISTINCT citizen_id) AS n,
           count(DISTINCT CASE WHEN consent_id IS NOT NULL THEN citizen_id END) AS w,
           count(*) FILTER (WHERE consent_status = 'GRANTED') AS g,
           count(*) FILTER (WHERE consent_status = 'REVOKED') AS r,
           count(*) FILTER (WHERE consent_status = 'EXPIRED') AS x
    FROM j
)
SELECT n AS active_citizens, w AS citizens_with_consent,
       CASE WHEN n = 0 THEN NULL ELSE ((20000 * w + n) // (2 * n)) / 100.0 END AS coverage_pct,
       CASE WHEN n = 0 THEN NULL ELSE ((200 * g + n) // (2 * n)) / 100.0 END
           AS avg_granted_per_citizen,
       g AS total_granted, r AS total_revoked, x AS total_expired
FROM t
