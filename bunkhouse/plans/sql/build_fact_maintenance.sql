WITH fact AS (
    SELECT request_date, room_id, assigned_staff_id AS staff_id, issue_type, count(*) AS requests,
           count(*) FILTER (maintenance_status = 'Completed') AS completed, sum(repair_cost) AS cost,
           (200 * sum(completed_date - request_date) + count(completed_date)) // (2 * count(completed_date))
               AS day_hundredths
    FROM maintenance_requests
    GROUP BY ALL
)
SELECT strftime(request_date, '%Y%m%d')::INT AS date_key, dorm_code, room_code, staff_code, issue_type,
       requests::INT AS requests_count, completed::INT AS completed_requests, cost::DECIMAL(12, 2) AS repair_cost,
       (day_hundredths::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_completion_days
FROM fact JOIN rooms USING (room_id) JOIN dormitories USING (dormitory_id) JOIN staff USING (staff_id)
