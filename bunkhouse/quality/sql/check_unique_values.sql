WITH sent (load_date, table_name, column_name, code, shared_value) AS (
    SELECT load_date, 'students', 'email', student_code, email FROM master_feed WHERE row_type = 'student'
    UNION SELECT load_date, 'students', 'phone', student_code, phone FROM master_feed WHERE row_type = 'student'
    UNION SELECT load_date, 'staff', 'phone', staff_code, phone FROM master_feed WHERE row_type = 'staff'
    UNION SELECT load_date, 'room_assignments', 'application_code', assignment_code, application_code
    FROM event_feed WHERE row_type = 'assignment'
),
stored (table_name, column_name, code, shared_value) AS (
    SELECT 'students', 'email', student_code, email FROM students
    UNION SELECT 'students', 'phone', student_code, phone FROM students
    UNION SELECT 'staff', 'phone', staff_code, phone FROM staff
    UNION SELECT 'room_assignments', 'application_code', assignment_code, application_code
    FROM room_assignments JOIN applications USING (application_id)
),
merged AS (
    FROM sent WHERE code IS NOT NULL
    UNION ALL
    FROM (SELECT unnest((SELECT list(DISTINCT load_date) FROM sent)) AS load_date, * FROM stored)
    ANTI JOIN sent USING (load_date, table_name, code)
)
SELECT load_date, table_name, column_name, shared_value, count(DISTINCT code) AS holders, min(code) AS first_code,
       max(code) AS last_code
FROM merged
WHERE shared_value IS NOT NULL
GROUP BY ALL
HAVING holders > 1
