WITH waiting AS (
    SELECT * FROM applications ANTI JOIN room_assignments USING (application_id)
    WHERE application_status = 'Pending'
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY application_date, application_id) = 1
),
queue AS (
    SELECT application_id, student_id, preferred_room_type_id AS room_type_id,
           row_number() OVER (PARTITION BY preferred_room_type_id ORDER BY application_date, application_id)
               AS queue_position
    FROM waiting
),
free AS (
    SELECT *, unnest(range(capacity - (
        SELECT count(*) FROM room_assignments s
        WHERE s.room_id = rooms.room_id AND DATE '2026-06-01' BETWEEN assigned_from AND assigned_to
    ))) AS bed
    FROM rooms WHERE room_status = 'Available'
),
beds AS (
    SELECT *, row_number() OVER (PARTITION BY room_type_id ORDER BY monthly_price, room_id) AS queue_position FROM free
)
SELECT application_id, student_id, room_type_name, queue_position, room_code, monthly_price
FROM queue LEFT JOIN beds USING (room_type_id, queue_position) JOIN room_types USING (room_type_id)
