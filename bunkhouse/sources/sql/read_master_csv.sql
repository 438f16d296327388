SELECT load_date, row_type, student_code, first_name, last_name, email, phone, study_program, study_year, enrolled_at
FROM master_feed WHERE row_type = 'student'
UNION ALL BY NAME
SELECT load_date, row_type, dorm_code, dorm_name, city, address, district
FROM master_feed WHERE row_type = 'dormitory'
UNION ALL BY NAME
SELECT load_date, row_type, room_code, dorm_code, room_type_name, floor_number, capacity, monthly_price, room_status,
       feature_codes
FROM master_feed WHERE row_type = 'room'
UNION ALL BY NAME
SELECT load_date, row_type, staff_code, first_name, last_name, position_name, dorm_code, phone
FROM master_feed WHERE row_type = 'staff'
