-- Every request with whether its calendar day is Monday to Friday.
SELECT request_id, isodow(request_date) <= 5 AS is_weekday FROM access_requests
