WITH checked (load_date, table_name, line) AS (
    SELECT load_date, 'students', to_json(struct_pack(
        student_code, first_name, last_name, email, phone, study_program, study_year, enrolled_at))
    FROM master_feed WHERE row_type = 'student'
    UNION ALL SELECT load_date, 'dormitories', to_json(struct_pack(dorm_code, dorm_name, city, address, district))
    FROM master_feed WHERE row_type = 'dormitory'
    UNION ALL SELECT load_date, 'room_types', to_json(struct_pack(room_type_name, capacity))
    FROM master_feed WHERE row_type = 'room'
    UNION ALL SELECT load_date, 'rooms', to_json(struct_pack(
        room_code, floor_number, capacity, monthly_price, room_status))
    FROM master_feed WHERE row_type = 'room' AND dorm_code || room_type_name IS NOT NULL
    UNION ALL SELECT load_date, 'staff', to_json(struct_pack(staff_code, first_name, last_name, position_name, phone))
    FROM master_feed WHERE row_type = 'staff' AND dorm_code IS NOT NULL
    UNION ALL SELECT load_date, 'applications', to_json(struct_pack(
        application_code, application_date, application_status))
    FROM event_feed WHERE row_type = 'assignment' AND student_code || preferred_room_type IS NOT NULL
    UNION ALL SELECT load_date, 'room_assignments', to_json(struct_pack(assignment_code, assigned_from, assigned_to))
    FROM event_feed
    WHERE row_type = 'assignment' AND application_code || room_code || assigned_by_staff_code IS NOT NULL
    UNION ALL SELECT load_date, 'payments', to_json(struct_pack(
        payment_code, payment_month, amount_paid, payment_status))
    FROM event_feed WHERE row_type = 'assignment' AND assignment_code IS NOT NULL
    UNION ALL SELECT load_date, 'maintenance_requests', to_json(struct_pack(
        maintenance_code, issue_type, request_date, maintenance_status, repair_cost))
    FROM event_feed WHERE row_type = 'maintenance'
        AND reported_room_code || reported_by_student_code || maintenance_staff_code IS NOT NULL
)
SELECT load_date, table_name, column_name, count(*) AS checked_lines,
       count(*) - count(line ->> column_name) AS null_lines
FROM (SELECT *, unnest(json_keys(line)) AS column_name FROM checked)
GROUP BY ALL
