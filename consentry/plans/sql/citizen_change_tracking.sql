-- Modified citizens with days from creation to modification (2 places, half away from zero).
WITH c AS (
    SELECT *, epoch_us(modified_date) - epoch_us(created_date) AS us
    FROM citizens WHERE modified_date IS NOT NULL
)
SELECT citizen_id, national_id, status, created_by, created_date, modified_by, modified_date,
       CASE WHEN us >= 0 THEN ((2 * us + 864000000) // 1728000000) / 100.0
            ELSE -((-2 * us + 864000000) // 1728000000) / 100.0 END AS days_to_modification
FROM c
