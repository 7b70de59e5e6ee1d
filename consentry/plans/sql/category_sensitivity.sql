-- Data categories labelled by sensitivity level.
SELECT category_id, category_name, sensitivity_level,
       CASE sensitivity_level WHEN 5 THEN 'HIGHLY SENSITIVE' WHEN 4 THEN 'SENSITIVE'
            WHEN 3 THEN 'MODERATE' WHEN 2 THEN 'LOW' ELSE 'MINIMAL' END AS sensitivity_label,
       requires_consent
FROM data_categories
