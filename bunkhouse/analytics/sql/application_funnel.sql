WITH followed AS (
    SELECT *, assigned_from - application_date AS wait,
           assignment_id IN (SELECT assignment_id FROM payments WHERE payment_status = 'Paid') AS has_paid
    FROM applications LEFT JOIN room_assignments USING (application_id) LEFT JOIN rooms USING (room_id)
)
SELECT date_trunc('month', application_date)::DATE AS month_start, room_type_name, count(*) AS applied,
       count(*) FILTER (application_status = 'Approved') AS approved, count(assignment_id) AS housed,
       count(*) FILTER (followed.room_type_id = preferred_room_type_id) AS got_preferred,
       count(*) FILTER (has_paid) AS paid,
       ((sign(sum(wait)) * ((200 * abs(sum(wait)) + count(wait)) // (2 * count(wait))))::BIGINT * 0.01)::DECIMAL(10, 2)
           AS avg_wait_days
FROM followed JOIN room_types ON room_types.room_type_id = preferred_room_type_id
GROUP BY ALL
