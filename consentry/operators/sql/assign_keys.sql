-- New citizen keys for registration commands after the largest stored key.
WITH regs AS (SELECT DISTINCT command_seq FROM citizen_commands WHERE command_type = 'REGISTER')
SELECT command_seq,
       (SELECT coalesce(max(citizen_id), 999) FROM citizens)
       + row_number() OVER (ORDER BY command_seq) AS new_key
FROM regs
