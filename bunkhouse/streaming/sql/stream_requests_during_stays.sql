SELECT DISTINCT request.maintenance_code, stay.assignment_code, stay.room_code, request.request_date
FROM event_feed request
JOIN event_feed stay
    ON stay.room_code = request.reported_room_code AND request.request_date BETWEEN stay.assigned_from AND stay.assigned_to
WHERE request.row_type = 'maintenance' AND request.maintenance_code IS NOT NULL
    AND stay.row_type = 'assignment' AND stay.assignment_code IS NOT NULL
