WITH request_months AS (
    SELECT dorm_code, request_date, completed_date, unnest((
        SELECT generate_series(
            date_trunc('month', min(request_date)), max(coalesce(completed_date, request_date)), INTERVAL 1 MONTH
        ) FROM maintenance_requests
    ))::DATE AS month_start
    FROM maintenance_requests JOIN rooms USING (room_id) JOIN dormitories USING (dormitory_id)
),
marked AS (
    SELECT *, request_date <= last_day(month_start) AND coalesce(completed_date > last_day(month_start), true) AS waiting
    FROM request_months
)
SELECT dorm_code, month_start, count(*) FILTER (date_trunc('month', request_date) = month_start) AS opened,
       count(*) FILTER (date_trunc('month', completed_date) = month_start) AS closed,
       count(*) FILTER (waiting) AS backlog, min(request_date) FILTER (waiting) AS oldest_open_date
FROM marked
GROUP BY ALL
