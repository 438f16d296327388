WITH found (load_date, row_type, code, column_name, bad_value) AS (
    SELECT load_date, row_type, student_code, 'study_year', study_year
    FROM master_feed WHERE row_type = 'student' AND (study_year < 1 OR study_year > 6)
    UNION ALL SELECT load_date, row_type, room_code, 'floor_number', floor_number
    FROM master_feed WHERE row_type = 'room' AND floor_number <= 0
    UNION ALL SELECT load_date, row_type, room_code, 'capacity', capacity
    FROM master_feed WHERE row_type = 'room' AND capacity <= 0
    UNION ALL SELECT load_date, row_type, room_code, 'monthly_price', monthly_price
    FROM master_feed WHERE row_type = 'room' AND monthly_price < 0
    UNION ALL SELECT load_date, row_type, payment_code, 'amount_paid', amount_paid
    FROM event_feed WHERE row_type = 'assignment' AND amount_paid < 0
    UNION ALL SELECT load_date, row_type, maintenance_code, 'repair_cost', repair_cost
    FROM event_feed WHERE row_type = 'maintenance' AND repair_cost < 0
)
SELECT * REPLACE (bad_value::DECIMAL(12, 2) AS bad_value) FROM found
