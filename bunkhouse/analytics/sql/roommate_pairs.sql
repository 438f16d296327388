WITH stays AS (
    SELECT assignment_id, student_id, room_id, assigned_from, assigned_to
    FROM room_assignments JOIN applications USING (application_id)
),
together AS (
    SELECT a.student_id AS first_student_id, b.student_id AS second_student_id, room_id,
           unnest(generate_series(
               greatest(a.assigned_from, b.assigned_from), least(a.assigned_to, b.assigned_to), INTERVAL 1 DAY
           ))::DATE AS day
    FROM stays a JOIN stays b USING (room_id)
    WHERE a.student_id < b.student_id
)
SELECT first_student_id, second_student_id, count(DISTINCT day) AS shared_days, count(DISTINCT room_id) AS shared_rooms,
       min(day) AS first_day, max(day) AS last_day
FROM together
GROUP BY ALL
