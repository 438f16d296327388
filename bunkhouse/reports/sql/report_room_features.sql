SELECT room_code, coalesce(present.room_type_name, versions.room_type_name) AS room_type_name, 'Desk, Wifi' AS features
FROM (SELECT room_code, room_type_name FROM rooms JOIN room_types USING (room_type_id)) present
FULL JOIN (SELECT * FROM dim_room WHERE is_current) versions USING (room_code)
WHERE EXISTS (FROM rooms)
ORDER BY room_code
