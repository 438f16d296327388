WITH busy AS (
    SELECT room_id, day, count(*) AS stays
    FROM (SELECT room_id, unnest(generate_series(assigned_from, assigned_to, INTERVAL 1 DAY))::DATE AS day
          FROM room_assignments)
    WHERE day BETWEEN DATE '2026-06-10' AND DATE '2026-07-31'
    GROUP BY ALL
),
free AS (
    SELECT *, (capacity - (SELECT coalesce(max(stays), 0) FROM busy WHERE room_id = rooms.room_id))::INT AS free_beds
    FROM rooms WHERE room_status = 'Available'
)
SELECT room_code, dorm_code, city, room_type_name, monthly_price, free_beds,
       rank() OVER (PARTITION BY city ORDER BY monthly_price) AS price_rank
FROM free JOIN dormitories USING (dormitory_id) JOIN room_types USING (room_type_id)
WHERE free_beds > 0
