WITH states AS (
    SELECT room_code, dorm_name, room_type_name, rooms.capacity, monthly_price, room_status
    FROM rooms JOIN dormitories USING (dormitory_id) JOIN room_types USING (room_type_id)
),
current AS (SELECT * FROM dim_room WHERE is_current),
refreshed AS (
    SELECT room_code, coalesce(effective_start_date, DATE '2026-06-01') AS effective_start_date
    FROM states NATURAL LEFT JOIN current
    UNION ALL
    SELECT room_code, effective_start_date FROM current ANTI JOIN rooms USING (room_code)
)
SELECT room_code, unnest(['WIFI', 'DESK']) AS feature_code, effective_start_date
FROM refreshed
WHERE EXISTS (FROM rooms)
