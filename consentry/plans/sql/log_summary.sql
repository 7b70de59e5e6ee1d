-- One row on distinct logs written in the 30 days before 2025-12-31 23:59:59.
WITH l AS (
    SELECT DISTINCT * FROM access_logs
    WHERE created_date >= TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 30 DAY
)
SELECT count(*) AS total_logs, min(created_date) AS oldest, max(created_date) AS newest,
       count(DISTINCT action_by) AS distinct_actors,
       count(*) FILTER (WHERE action_result = 'SUCCESS') AS success,
       count(*) FILTER (WHERE action_result = 'DENIED') AS denied,
       count(*) FILTER (WHERE action_result = 'ERROR') AS error
FROM l
