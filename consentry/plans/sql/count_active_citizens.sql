-- Number of citizens whose status is exactly ACTIVE.
SELECT count(*) AS active_citizens FROM citizens WHERE status = 'ACTIVE'
