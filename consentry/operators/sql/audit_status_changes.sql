-- The MODIFY log each accepted, status-changing status command should produce.
WITH cmds AS (
    SELECT DISTINCT k.command_seq, k.citizen_id, k.new_status, k.actor, c.status AS stored
    FROM citizen_commands k JOIN citizens c ON c.citizen_id = k.citizen_id
    WHERE k.command_type = 'SET_STATUS' AND k.new_status IN ('ACTIVE', 'SUSPENDED', 'INACTIVE')
), t AS (
    SELECT *, coalesce(lag(new_status) OVER (PARTITION BY citizen_id ORDER BY command_seq),
                       stored) AS old_status
    FROM cmds
)
SELECT command_seq, citizen_id, old_status, new_status, actor AS action_by,
       'SUCCESS' AS action_result
FROM t WHERE old_status IS NOT NULL AND old_status <> new_status
