-- Citizen changes of the command feed allowed only on weekends that are not holidays.
WITH c AS (
    SELECT DISTINCT command_seq, command_type, command_ts FROM citizen_commands
    WHERE command_type IN ('REGISTER', 'SET_STATUS', 'UPDATE_CONTACT')
), g AS (
    SELECT command_seq,
           CASE command_type WHEN 'REGISTER' THEN 'INSERT' ELSE 'UPDATE' END AS op,
           CASE WHEN isodow(command_ts) <= 5 THEN -20100
                WHEN EXISTS (SELECT 1 FROM holidays h
                             WHERE CAST(h.holiday_date AS DATE) = CAST(command_ts AS DATE))
                    THEN -20101 END AS error_code
    FROM c
)
SELECT command_seq, op, error_code IS NULL AS allowed, CAST(error_code AS INTEGER) AS error_code
FROM g
