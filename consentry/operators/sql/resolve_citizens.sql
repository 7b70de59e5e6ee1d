-- Each national id of the citizen feed with its one ACTIVE holder (-1 when several).
WITH ids AS (SELECT DISTINCT national_id FROM citizen_commands WHERE national_id IS NOT NULL),
holders AS (
    SELECT national_id, count(*) AS n, min(citizen_id) AS k
    FROM citizens WHERE status = 'ACTIVE' GROUP BY national_id
)
SELECT i.national_id, CASE WHEN h.n > 1 THEN -1 ELSE h.k END AS citizen_id
FROM ids i LEFT JOIN holders h ON h.national_id = i.national_id
