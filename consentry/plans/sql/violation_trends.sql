-- Violations of the twelve calendar months before 2025-12-31 23:59:59 per month and type.
WITH v AS (
    SELECT CAST(date_trunc('month', violation_date) AS DATE) AS month, violation_type, entity_id,
           penalty_amount, CAST(penalty_amount * 100 AS BIGINT) AS cents
    FROM violations WHERE violation_date >= TIMESTAMP '2024-12-31 23:59:59'
)
SELECT month, violation_type, count(*) AS violation_count,
       CAST(sum(penalty_amount) AS DOUBLE) AS total_penalty,
       CASE WHEN count(cents) = 0 THEN NULL
            WHEN sum(cents) >= 0 THEN ((2 * sum(cents) + count(cents)) // (2 * count(cents))) / 100.0
            ELSE -((-2 * sum(cents) + count(cents)) // (2 * count(cents))) / 100.0 END
           AS avg_penalty,
       count(DISTINCT entity_id) AS distinct_entities
FROM v GROUP BY month, violation_type
