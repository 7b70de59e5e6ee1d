-- Commands of both feeds stamped earlier than a command that arrived before them, with the gap.
WITH f AS (
    SELECT DISTINCT 'citizen' AS feed, command_seq, command_type, command_ts FROM citizen_commands
    UNION ALL
    SELECT DISTINCT 'request', command_seq, command_type, command_ts FROM request_commands
), w AS (
    SELECT *, max(command_ts) OVER (PARTITION BY feed ORDER BY command_seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS latest_before
    FROM f
)
SELECT feed, command_seq, command_type, command_ts, latest_before,
       (epoch_us(latest_before) - epoch_us(command_ts)) / 1000000.0 AS late_seconds
FROM w WHERE latest_before > command_ts
