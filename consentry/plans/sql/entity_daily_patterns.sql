-- Per organisation and day of the 30 days before 2025-12-31 23:59:59, with running figures; 50 rows.
WITH g AS (
    SELECT CAST(request_date AS DATE) AS activity_date, entity_id, count(*) AS daily_requests,
           count(risk_score) AS n, sum(CAST(risk_score * 100 AS BIGINT)) AS s,
           CAST(max(risk_score) AS DOUBLE) AS max_risk,
           count(*) FILTER (WHERE request_status = 'DENIED') AS denied_count
    FROM access_requests
    WHERE request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY
    GROUP BY 1, 2
), m AS (SELECT *, CASE WHEN n = 0 THEN NULL ELSE s::DOUBLE / (100 * n) END AS mean FROM g),
w AS (
    SELECT *,
           sum(daily_requests) OVER (PARTITION BY entity_id ORDER BY activity_date
                                     ROWS UNBOUNDED PRECEDING) AS cum,
           avg(mean) OVER (PARTITION BY entity_id ORDER BY activity_date
                           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mov,
           mean - lag(mean) OVER (PARTITION BY entity_id ORDER BY activity_date) AS chg,
           rank() OVER (PARTITION BY entity_id ORDER BY mean DESC NULLS FIRST) AS rk
    FROM m
)
SELECT activity_date, entity_id, daily_requests,
       CASE WHEN n = 0 THEN NULL ELSE ((20 * s + n) // (2 * n)) / 1000.0 END AS avg_risk,
       max_risk, denied_count, CAST(cum AS BIGINT) AS cumulative_requests,
       round(mov, 3) AS moving_avg_risk_7d, chg AS risk_change_from_prev_day,
       CAST(rk AS INTEGER) AS risk_rank_in_history
FROM w ORDER BY activity_date DESC, entity_id LIMIT 50
