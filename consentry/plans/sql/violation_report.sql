-- Violations of 2025 (inclusive bounds) per type with count and total penalty.
SELECT violation_type, count(*) AS violation_count,
       CAST(sum(penalty_amount) AS DOUBLE) AS total_penalty
FROM violations
WHERE violation_date BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
GROUP BY violation_type
