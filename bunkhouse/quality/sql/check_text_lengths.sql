WITH declared (row_type, table_name, lengths) AS (VALUES
    ('student', 'students',
     MAP {'student_code': 20, 'first_name': 50, 'last_name': 50, 'email': 120, 'phone': 30, 'study_program': 100}),
    ('dormitory', 'dormitories', MAP {'dorm_code': 20, 'dorm_name': 100, 'city': 80, 'address': 120, 'district': 80}),
    ('room', 'room_types', MAP {'room_type_name': 50}),
    ('room', 'rooms', MAP {'room_code': 20, 'room_status': 30}),
    ('staff', 'staff', MAP {'staff_code': 20, 'first_name': 50, 'last_name': 50, 'position_name': 60, 'phone': 30}),
    ('assignment', 'applications', MAP {'application_code': 20, 'application_status': 30}),
    ('assignment', 'room_assignments', MAP {'assignment_code': 20}),
    ('assignment', 'payments', MAP {'payment_code': 20, 'payment_status': 30}),
    ('maintenance', 'maintenance_requests', MAP {'maintenance_code': 20, 'issue_type': 50, 'maintenance_status': 30})
),
limits AS (
    SELECT row_type, table_name, unnest(map_keys(lengths)) AS column_name, unnest(map_values(lengths)) AS allowed_length
    FROM declared
),
lines AS (
    SELECT load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM (FROM master_feed UNION ALL BY NAME FROM event_feed)
),
cells AS (UNPIVOT lines ON COLUMNS(* EXCLUDE (load_date, row_type)) INTO NAME column_name VALUE content)
SELECT load_date, table_name, column_name, allowed_length, max(length(content))::INT AS longest,
       count(*) FILTER (length(content) > allowed_length) AS overlong_lines
FROM cells JOIN limits USING (row_type, column_name)
GROUP BY ALL
