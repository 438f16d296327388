WITH workloads AS (
    SELECT staff_code, staff.dormitory_id,
           (SELECT count(*) FROM room_assignments WHERE assigned_by_staff_id = staff_id) AS stays_assigned,
           count(maintenance_id) AS requests_count, count(*) FILTER (maintenance_status = 'Open') AS open_requests,
           count(*) FILTER (rooms.dormitory_id != staff.dormitory_id) AS away_requests,
           median(completed_date - request_date)::DECIMAL(10, 2) AS median_days
    FROM staff LEFT JOIN maintenance_requests ON assigned_staff_id = staff_id LEFT JOIN rooms USING (room_id)
    GROUP BY staff_id, staff_code, staff.dormitory_id
)
SELECT staff_code, dorm_code, stays_assigned, requests_count, open_requests, away_requests, median_days,
       rank() OVER (PARTITION BY dorm_code ORDER BY stays_assigned + requests_count DESC) AS workload_rank
FROM workloads JOIN dormitories USING (dormitory_id)
