WITH counted AS (
    SELECT *, (SELECT count(*) FROM room_assignments s
               WHERE s.room_id = rooms.room_id AND DATE '2026-06-01' BETWEEN assigned_from AND assigned_to) AS stays
    FROM rooms
)
SELECT dorm_name, room_type_name, count(*) AS rooms_count, sum(stays)::BIGINT AS active_assignments,
       sum(counted.capacity * greatest(stays, 1))::BIGINT AS total_beds
FROM counted JOIN dormitories USING (dormitory_id) JOIN room_types USING (room_type_id)
GROUP BY ALL
ORDER BY ALL
