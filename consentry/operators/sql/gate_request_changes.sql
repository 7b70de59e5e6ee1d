-- Request changes of the command feed allowed only on weekends that are not holidays.
WITH c AS (
    SELECT DISTINCT command_seq, command_type, command_ts FROM request_commands
    WHERE command_type IN ('SUBMIT', 'REVIEW', 'CANCEL')
), g AS (
    SELECT command_seq,
           CASE command_type WHEN 'SUBMIT' THEN 'INSERT' WHEN 'REVIEW' THEN 'UPDATE'
                ELSE 'DELETE' END AS op,
           CASE WHEN isodow(command_ts) <= 5 THEN -20102
                WHEN EXISTS (SELECT 1 FROM holidays h
                             WHERE CAST(h.holiday_date AS DATE) = CAST(command_ts AS DATE))
                    THEN -20103 END AS error_code
    FROM c
)
SELECT command_seq, op, error_code IS NULL AS allowed, CAST(error_code AS INTEGER) AS error_code
FROM g
