-- Organisations ranked by mean risk of the 30 days before 2025-12-31 23:59:59; top ten.
WITH g AS (
    SELECT entity_id, count(*) AS request_count, count(risk_score) AS n,
           sum(CAST(risk_score * 100 AS BIGINT)) AS s, CAST(max(risk_score) AS DOUBLE) AS max_risk
    FROM access_requests
    WHERE request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY
    GROUP BY entity_id
), m AS (SELECT *, CASE WHEN n = 0 THEN NULL ELSE s::DOUBLE / (100 * n) END AS mean FROM g),
r AS (
    SELECT *, CAST(rank() OVER (ORDER BY mean DESC NULLS LAST) AS INTEGER) AS risk_rank,
           CAST(dense_rank() OVER (ORDER BY mean DESC NULLS LAST) AS INTEGER) AS dense_risk_rank
    FROM m
)
SELECT entity_id, request_count,
       CASE WHEN n = 0 THEN NULL ELSE ((20 * s + n) // (2 * n)) / 1000.0 END AS avg_risk,
       max_risk, risk_rank, dense_risk_rank
FROM r WHERE risk_rank <= 10 ORDER BY risk_rank, entity_id LIMIT 10
