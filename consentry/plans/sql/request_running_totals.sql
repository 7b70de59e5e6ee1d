-- Daily requests of the 30 days before 2025-12-31 23:59:59 with running total and 7-row mean.
WITH d AS (
    SELECT CAST(request_date AS DATE) AS request_day, count(*) AS daily_requests
    FROM access_requests
    WHERE request_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY
    GROUP BY 1
)
SELECT request_day, daily_requests,
       CAST(sum(daily_requests) OVER (ORDER BY request_day ROWS UNBOUNDED PRECEDING) AS BIGINT)
           AS cumulative_requests,
       avg(daily_requests) OVER (ORDER BY request_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
           AS moving_avg_7days
FROM d
