-- Runs of an organisation's requests each at most 300 seconds after the previous one, 3 or more.
WITH g AS (
    SELECT entity_id, request_id, request_date, request_status, risk_score,
           epoch_us(request_date) - epoch_us(lag(request_date) OVER (
               PARTITION BY entity_id ORDER BY request_date, request_id)) AS gap
    FROM access_requests
), s AS (
    SELECT *, sum(CASE WHEN gap IS NULL OR gap > 300000000 THEN 1 ELSE 0 END) OVER (
               PARTITION BY entity_id ORDER BY request_date, request_id
               ROWS UNBOUNDED PRECEDING) AS burst_no
    FROM g
)
SELECT entity_id, CAST(burst_no AS BIGINT) AS burst_no, min(request_date) AS started,
       max(request_date) AS ended,
       (epoch_us(max(request_date)) - epoch_us(min(request_date))) / 1000000.0 AS span_seconds,
       count(*) AS request_count,
       count(*) FILTER (WHERE request_status = 'DENIED') AS denied,
       CASE WHEN count(risk_score) = 0 THEN NULL
            ELSE ((20 * sum(CAST(risk_score * 100 AS BIGINT)) + count(risk_score))
                  // (2 * count(risk_score))) / 1000.0 END AS avg_risk
FROM s GROUP BY entity_id, burst_no HAVING count(*) >= 3
