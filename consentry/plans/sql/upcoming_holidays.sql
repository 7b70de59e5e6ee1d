-- Holidays at or after 2025-12-31 23:59:59 with weekday, recurrence and whole days away.
WITH h AS (
    SELECT *, epoch_us(holiday_date) - epoch_us(TIMESTAMP '2025-12-31 23:59:59') AS us
    FROM holidays WHERE holiday_date >= TIMESTAMP '2025-12-31 23:59:59'
)
SELECT holiday_id, holiday_name, holiday_date, dayname(holiday_date) AS weekday, holiday_type,
       CASE WHEN is_recurring = 'Y' THEN 'Annual' ELSE 'One-time' END AS recurrence,
       (2 * us + 86400000000) // 172800000000 AS days_away
FROM h
