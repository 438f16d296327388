WITH latest AS (
    SELECT * FROM event_feed WHERE row_type = 'maintenance' AND maintenance_code IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY maintenance_code)
),
requests AS (
    SELECT false AS delivered, request_date, room_code, staff_code, issue_type, completed_date, maintenance_status,
           repair_cost
    FROM maintenance_requests JOIN rooms USING (room_id) JOIN staff ON staff_id = assigned_staff_id
    UNION ALL
    SELECT true, request_date, reported_room_code, staff_code, issue_type, completed_date, maintenance_status,
           repair_cost
    FROM latest JOIN staff ON staff_code = maintenance_staff_code
    WHERE issue_type IS NOT NULL AND repair_cost >= 0 AND coalesce(completed_date, request_date) >= request_date
),
summaries AS (
    SELECT delivered, request_date, dorm_code, room_code, staff_code, issue_type, {
        requests_count: count(*)::INT,
        completed_requests: count(*) FILTER (maintenance_status = 'Completed')::INT,
        repair_cost: sum(repair_cost)::DECIMAL(12, 2),
        avg_completion_days: (((200 * sum(completed_date - request_date) + count(completed_date))
            // (2 * count(completed_date)))::BIGINT * 0.01)::DECIMAL(10, 2)
    } AS measures
    FROM requests JOIN rooms USING (room_code) JOIN dormitories USING (dormitory_id)
    GROUP BY ALL
),
merged AS (
    SELECT request_date, dorm_code, room_code, staff_code, issue_type, last(measures ORDER BY delivered) AS final,
           CASE WHEN bool_and(delivered) THEN 'inserted' WHEN count(DISTINCT measures) = 2 THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM summaries
    GROUP BY ALL
)
SELECT request_date, dorm_code, room_code, staff_code, issue_type, final.*, outcome FROM merged
