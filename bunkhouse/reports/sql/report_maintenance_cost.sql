WITH fact AS (
    SELECT request_date, room_id, assigned_staff_id AS staff_id, issue_type, count(*) AS requests,
           count(*) FILTER (maintenance_status = 'Completed') AS completed, sum(repair_cost) AS cost,
           (200 * sum(completed_date - request_date) + count(completed_date)) // (2 * count(completed_date))
               AS day_hundredths
    FROM maintenance_requests
    GROUP BY ALL
)
SELECT dorm_name, issue_type,
       sum(requests)::BIGINT AS requests_count, sum(completed)::BIGINT AS completed_requests,
       sum(cost)::DECIMAL(20, 2) AS repair_cost,
       (((2 * sum(day_hundredths) + count(day_hundredths)) // (2 * count(day_hundredths)))::BIGINT * 0.01)
           ::DECIMAL(10, 2) AS avg_completion_days
FROM fact JOIN rooms USING (room_id) JOIN dormitories USING (dormitory_id)
GROUP BY ALL
ORDER BY repair_cost DESC, dorm_name, issue_type
