WITH used AS (
    SELECT unnest([assigned_from, date_trunc('month', assigned_from)::DATE]) AS day FROM room_assignments
    UNION SELECT application_date FROM applications
    UNION SELECT request_date FROM maintenance_requests
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS full_date, month(day)::INT AS month_number,
       quarter(day)::INT AS quarter_number, year(day)::INT AS year_number
FROM used
