WITH cmds AS (
  SELECT DISTINCT command_seq, request_id FROM request_commands WHERE command_type = 'CANCEL'),
seen AS (
  SELECT c.command_seq, c.request_id, r.request_id IS NOT NULL AS stored, r.request_status,
         (SELECT count(DISTINCT log_id) FROM access_logs l WHERE l.request_id = c.request_id) AS logs,
         (SELECT count(DISTINCT alert_id) FROM alerts a WHERE a.request_id = c.request_id) AS alerts,
         (SELECT count(DISTINCT violation_id) FROM violations v WHERE v.request_id = c.request_id) AS violations,
         row_number() OVER (PARTITION BY c.request_id ORDER BY c.command_seq) AS turn
  FROM cmds c LEFT JOIN access_requests r ON r.request_id = c.request_id),
judged AS (
  SELECT *, CASE WHEN NOT stored OR (turn > 1 AND logs + alerts + violations = 0) THEN 'NOT_FOUND'
                 WHEN logs + alerts + violations > 0 THEN 'BLOCKED' ELSE 'DELETED' END AS outcome
  FROM seen)
SELECT command_seq, request_id, outcome,
       CASE WHEN outcome <> 'NOT_FOUND' THEN request_status END AS request_status,
       CASE WHEN outcome <> 'NOT_FOUND' THEN logs ELSE 0 END AS logs,
       CASE WHEN outcome <> 'NOT_FOUND' THEN alerts ELSE 0 END AS alerts,
       CASE WHEN outcome <> 'NOT_FOUND' THEN violations ELSE 0 END AS violations
FROM judged
