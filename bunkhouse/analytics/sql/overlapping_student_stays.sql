WITH stays AS (
    SELECT assignment_id, student_id, room_id, assigned_from, assigned_to
    FROM room_assignments JOIN applications USING (application_id)
)
SELECT a.assignment_id AS first_assignment_id, b.assignment_id AS second_assignment_id, student_code,
       greatest(a.assigned_from, b.assigned_from) AS overlap_from, least(a.assigned_to, b.assigned_to) AS overlap_to,
       (overlap_to - overlap_from + 1)::INT AS overlap_days, a.room_id = b.room_id AS same_room
FROM stays a JOIN stays b USING (student_id) JOIN students USING (student_id)
WHERE a.assignment_id < b.assignment_id AND overlap_from <= overlap_to
