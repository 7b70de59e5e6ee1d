-- Each command of both feeds once, with its number of copies and whether it arrived late.
WITH f AS (
    SELECT 'citizen' AS feed, command_seq, command_type, command_ts FROM citizen_commands
    UNION ALL
    SELECT 'request', command_seq, command_type, command_ts FROM request_commands
), g AS (
    SELECT feed, command_seq, any_value(command_type) AS command_type,
           any_value(command_ts) AS command_ts, count(*) AS copies
    FROM f GROUP BY feed, command_seq
)
SELECT feed, command_seq, command_type, command_ts, copies,
       coalesce(max(command_ts) OVER (PARTITION BY feed ORDER BY command_seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                > command_ts, false) AS late
FROM g
