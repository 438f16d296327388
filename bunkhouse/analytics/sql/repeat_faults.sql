SELECT request.maintenance_id, room_id, issue_type, request.request_date,
       repair.maintenance_id AS previous_maintenance_id, repair.assigned_staff_id AS previous_staff_id,
       (request.request_date - repair.completed_date)::INT AS days_since_repair
FROM maintenance_requests request JOIN maintenance_requests repair USING (room_id, issue_type)
WHERE days_since_repair BETWEEN 1 AND 30
QUALIFY row_number() OVER (
    PARTITION BY request.maintenance_id ORDER BY repair.completed_date DESC, repair.maintenance_id DESC
) = 1
