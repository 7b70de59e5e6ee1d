-- Every request with whether its calendar day is a listed holiday.
SELECT r.request_id,
       EXISTS (SELECT 1 FROM holidays h
               WHERE CAST(h.holiday_date AS DATE) = CAST(r.request_date AS DATE)) AS is_holiday
FROM access_requests r
