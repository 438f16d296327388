WITH uses (line_id, load_date, column_name, parent, code) AS (
    SELECT line_id, load_date, unnest(['student_code', 'preferred_room_type']), unnest(['student', 'type']),
           unnest([student_code, preferred_room_type])
    FROM event_feed WHERE row_type = 'assignment'
    UNION ALL
    SELECT line_id, load_date, unnest(['room_code', 'assigned_by_staff_code']), unnest(['room', 'staff']),
           unnest([room_code, assigned_by_staff_code])
    FROM event_feed WHERE row_type = 'assignment' AND assignment_code IS NOT NULL
    UNION ALL
    SELECT line_id, load_date, unnest(['reported_room_code', 'reported_by_student_code', 'maintenance_staff_code']),
           unnest(['room', 'student', 'staff']),
           unnest([reported_room_code, reported_by_student_code, maintenance_staff_code])
    FROM event_feed WHERE row_type = 'maintenance'
),
known (parent, code, since) AS (
    SELECT 'student', student_code, DATE '-infinity' FROM students
    UNION SELECT 'room', room_code, DATE '-infinity' FROM rooms
    UNION SELECT 'type', room_type_name, DATE '-infinity' FROM room_types
    UNION SELECT 'staff', staff_code, DATE '-infinity' FROM staff
    UNION SELECT 'student', student_code, load_date FROM master_feed WHERE row_type = 'student'
    UNION SELECT 'room', room_code, load_date FROM master_feed WHERE row_type = 'room'
    UNION SELECT 'type', room_type_name, load_date FROM master_feed WHERE row_type = 'room'
    UNION SELECT 'staff', staff_code, load_date FROM master_feed WHERE row_type = 'staff'
)
SELECT line_id, column_name, load_date, code,
       CASE WHEN code IS NULL THEN 'missing'
            WHEN EXISTS (
                FROM known k WHERE k.parent = u.parent AND k.since <= u.load_date
                AND translate(trim(k.code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                  = translate(trim(u.code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            ) THEN 'near'
            ELSE 'unknown' END AS reason
FROM uses u
WHERE NOT EXISTS (FROM known k WHERE k.parent = u.parent AND k.code = u.code AND k.since <= u.load_date)
