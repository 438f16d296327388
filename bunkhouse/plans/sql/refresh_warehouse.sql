WITH states AS (
    SELECT room_code, dorm_name, room_type_name, rooms.capacity, monthly_price, room_status
    FROM rooms JOIN dormitories USING (dormitory_id) JOIN room_types USING (room_type_id)
),
current AS (SELECT * FROM dim_room WHERE is_current),
sizes (table_name, row_count) AS (
    SELECT 'dim_date', count(*) FROM (
        SELECT unnest([assigned_from, date_trunc('month', assigned_from)::DATE]) FROM room_assignments
        UNION SELECT application_date FROM applications
        UNION SELECT request_date FROM maintenance_requests)
    UNION ALL SELECT 'dim_dormitory', count(*) FROM dormitories
    UNION ALL SELECT 'dim_staff', count(*) FROM staff
    UNION ALL SELECT 'dim_room', count(*) + (SELECT count(*) FROM dim_room)
        FROM states NATURAL LEFT JOIN current WHERE room_key IS NULL
    UNION ALL SELECT 'dim_feature', 2 * least(count(*), 1) + count(*) FILTER (room_code = 'R101') FROM rooms
    UNION ALL SELECT 'bridge_room_feature', 2 * count(*)
        FROM rooms FULL JOIN current USING (room_code) WHERE EXISTS (FROM states)
)
SELECT *, NULL::BIGINT AS units, NULL::DECIMAL(20, 2) AS amount FROM sizes
UNION ALL
SELECT 'fact_occupancy',
       (SELECT count(*) FROM rooms) * (SELECT count(DISTINCT date_trunc('month', assigned_from)) FROM room_assignments),
       count(*), coalesce(sum(amount_paid), 0)::DECIMAL(20, 2)
FROM payments
UNION ALL
SELECT 'fact_maintenance', count(DISTINCT (request_date, room_id, assigned_staff_id, issue_type)),
       count(*), coalesce(sum(repair_cost), 0)::DECIMAL(20, 2)
FROM maintenance_requests
