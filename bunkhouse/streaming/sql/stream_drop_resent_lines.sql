SELECT DISTINCT maintenance_code, reported_by_student_code, reported_room_code, issue_type, request_date,
       completed_date, maintenance_status, repair_cost, maintenance_staff_code
FROM event_feed
WHERE row_type = 'maintenance'
