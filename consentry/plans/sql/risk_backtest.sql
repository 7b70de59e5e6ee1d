-- Per threshold of the risk score: requests flagged, and violations caught and missed.
WITH scored AS (
    SELECT r.risk_score, EXISTS (SELECT 1 FROM violations v WHERE v.request_id = r.request_id
                                 AND v.status IS DISTINCT FROM 'DISMISSED') AS is_case
    FROM access_requests r
),
counts AS (
    SELECT CAST(t AS INTEGER) AS threshold,
           count(*) FILTER (risk_score * 100 >= t) AS flagged,
           count(*) FILTER (risk_score * 100 >= t AND is_case) AS caught,
           count(*) FILTER (is_case) AS cases
    FROM range(101) AS thresholds(t) LEFT JOIN scored ON true
    GROUP BY t
)
SELECT threshold, flagged, caught, cases - caught AS missed,
       CASE WHEN flagged > 0 THEN caught / flagged END AS precision,
       CASE WHEN cases > 0 THEN caught / cases END AS recall
FROM counts
