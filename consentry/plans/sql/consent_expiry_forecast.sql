-- GRANTED consents expiring in the 90 days after 2025-12-31 23:59:59, per month of expiry.
SELECT CAST(date_trunc('month', expiry_date) AS DATE) AS month, count(*) AS expiring,
       count(DISTINCT citizen_id) AS citizens,
       array_to_string(list_sort(list_distinct(list(data_category_id))), ', ') AS categories
FROM consent_records
WHERE consent_status = 'GRANTED'
  AND expiry_date BETWEEN TIMESTAMP '2025-12-31 23:59:59'
                      AND TIMESTAMP '2025-12-31 23:59:59' + INTERVAL 90 DAY
GROUP BY CAST(date_trunc('month', expiry_date) AS DATE)
