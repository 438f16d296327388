WITH lines (load_date, table_name, code, content) AS (
    SELECT load_date, 'students', student_code,
           json_array(first_name, last_name, email, phone, study_program, study_year, enrolled_at)
    FROM master_feed WHERE row_type = 'student'
    UNION ALL SELECT load_date, 'dormitories', dorm_code, json_array(dorm_name, city, address, district)
    FROM master_feed WHERE row_type = 'dormitory'
    UNION ALL SELECT DISTINCT load_date, 'room_types', room_type_name, json_array(capacity)
    FROM master_feed WHERE row_type = 'room'
    UNION ALL SELECT load_date, 'rooms', room_code,
           json_array(dorm_code, room_type_name, floor_number, capacity, monthly_price, room_status)
    FROM master_feed SEMI JOIN dormitories USING (dorm_code) SEMI JOIN room_types USING (room_type_name)
    WHERE row_type = 'room'
    UNION ALL SELECT load_date, 'staff', staff_code, json_array(first_name, last_name, position_name, dorm_code, phone)
    FROM master_feed SEMI JOIN dormitories USING (dorm_code) WHERE row_type = 'staff'
    UNION ALL SELECT load_date, 'applications', application_code,
           json_array(student_code, preferred_room_type, application_date, application_status)
    FROM event_feed SEMI JOIN students USING (student_code) SEMI JOIN room_types ON room_type_name = preferred_room_type
    WHERE row_type = 'assignment'
    UNION ALL SELECT load_date, 'room_assignments', assignment_code,
           json_array(application_code, room_code, assigned_by_staff_code, assigned_from, assigned_to)
    FROM event_feed SEMI JOIN applications USING (application_code) SEMI JOIN rooms USING (room_code)
        SEMI JOIN staff ON staff_code = assigned_by_staff_code
    WHERE row_type = 'assignment'
    UNION ALL SELECT load_date, 'payments', payment_code,
           json_array(assignment_code, payment_month, amount_paid, payment_status)
    FROM event_feed SEMI JOIN room_assignments USING (assignment_code) WHERE row_type = 'assignment'
    UNION ALL SELECT load_date, 'maintenance_requests', maintenance_code,
           json_array(reported_room_code, reported_by_student_code, maintenance_staff_code, issue_type, request_date,
                      completed_date, maintenance_status, repair_cost)
    FROM event_feed SEMI JOIN rooms ON rooms.room_code = reported_room_code
        SEMI JOIN students ON students.student_code = reported_by_student_code
        SEMI JOIN staff ON staff_code = maintenance_staff_code
    WHERE row_type = 'maintenance'
)
SELECT load_date, table_name, code, count(*) AS line_count, count(DISTINCT content) AS variants
FROM lines
WHERE code IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
