WITH stays AS (FROM room_assignments JOIN applications USING (application_id)),
bills AS (
    SELECT payment_code, date_diff('month', assigned_from, payment_month) AS months_in,
           date_diff('month', assigned_to, payment_month) AS months_over
    FROM payments JOIN room_assignments USING (assignment_id)
)
SELECT 'room_assignments' AS table_name, assignment_code AS code, 'application not approved' AS finding
FROM stays WHERE application_status IN ('Rejected', 'Pending')
UNION ALL
SELECT 'room_assignments', assignment_code, 'starts before application' FROM stays WHERE application_date > assigned_from
UNION ALL
SELECT 'payments', payment_code, 'billed before stay' FROM bills WHERE months_in < 0
UNION ALL
SELECT 'payments', payment_code, 'billed after stay' FROM bills WHERE months_over > 0
UNION ALL
SELECT 'maintenance_requests', maintenance_code,
       if(completed_date IS NULL, 'completed without date', 'open with completion date')
FROM maintenance_requests WHERE (maintenance_status = 'Completed') = (completed_date IS NULL)
UNION ALL
SELECT 'maintenance_requests', maintenance_code, 'reporter lived elsewhere'
FROM maintenance_requests AS request
WHERE NOT EXISTS (
    FROM stays
    WHERE stays.room_id = request.room_id AND student_id = reported_by_student_id
      AND request_date BETWEEN assigned_from AND assigned_to
)
