WITH latest AS (
    SELECT * FROM event_feed WHERE row_type = 'maintenance' AND maintenance_code IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY maintenance_code)
)
SELECT dorm_code, date_trunc('week', request_date)::DATE AS week_start, count(*) AS requests_count,
       count(*) FILTER (maintenance_status = 'Completed') AS completed_requests,
       sum(coalesce(repair_cost, 0))::DECIMAL(20, 2) AS repair_cost
FROM latest JOIN rooms ON rooms.room_code = reported_room_code JOIN dormitories USING (dormitory_id)
WHERE request_date IS NOT NULL
GROUP BY ALL
