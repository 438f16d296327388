WITH room AS (
    SELECT room_code, dorm_name, room_type_name, rooms.capacity, monthly_price, room_status
    FROM rooms JOIN dormitories USING (dormitory_id) JOIN room_types USING (room_type_id)
),
version AS (FROM dim_room WHERE is_current)
SELECT room_code, 'changed' AS drift,
       concat_ws(',',
           if(room.dorm_name != version.dorm_name, 'dorm_name', NULL),
           if(room.room_type_name != version.room_type_name, 'room_type_name', NULL),
           if(room.capacity != version.capacity, 'capacity', NULL),
           if(room.monthly_price != version.monthly_price, 'monthly_price', NULL),
           if(room.room_status != version.room_status, 'room_status', NULL)
       ) AS changed_columns,
       effective_start_date AS current_since
FROM room JOIN version USING (room_code)
WHERE changed_columns != ''
UNION ALL
SELECT room_code, 'unversioned', NULL, NULL FROM room ANTI JOIN version USING (room_code)
UNION ALL
SELECT room_code, 'departed', NULL, effective_start_date FROM version ANTI JOIN room USING (room_code)
