-- Citizens requested in the 90 days before 2025-12-31 23:59:59 in quartiles of mean risk; top 30.
WITH g AS (
    SELECT c.citizen_id, c.first_name || ' ' || c.last_name AS citizen_name,
           count(*) AS total_access_requests, count(r.risk_score) AS n,
           sum(CAST(r.risk_score * 100 AS BIGINT)) AS s
    FROM access_requests r
    JOIN digital_ids d ON d.digital_id = r.digital_id
    JOIN citizens c ON c.citizen_id = d.citizen_id
    WHERE r.request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 90 DAY
    GROUP BY c.citizen_id, c.first_name, c.last_name
), m AS (SELECT *, CASE WHEN n = 0 THEN NULL ELSE s::DOUBLE / (100 * n) END AS mean FROM g),
q AS (
    SELECT *, CAST(ntile(4) OVER (ORDER BY mean ASC NULLS LAST, citizen_id) AS INTEGER)
                  AS risk_quartile
    FROM m
)
SELECT citizen_id, citizen_name, total_access_requests,
       CASE WHEN n = 0 THEN NULL ELSE ((20 * s + n) // (2 * n)) / 1000.0 END AS avg_risk,
       risk_quartile,
       CASE risk_quartile WHEN 4 THEN 'HIGH RISK' WHEN 3 THEN 'MODERATE RISK'
            WHEN 2 THEN 'LOW RISK' ELSE 'MINIMAL RISK' END AS risk_category
FROM q ORDER BY risk_quartile DESC, mean DESC NULLS FIRST, citizen_id LIMIT 30
