WITH room_days AS (
    SELECT room_id, room_code, unnest((
        SELECT generate_series(min(assigned_from), DATE '2026-06-01', INTERVAL 1 DAY) FROM room_assignments
    ))::DATE AS day
    FROM rooms
),
empty AS (
    SELECT room_code, day, day - row_number() OVER (PARTITION BY room_code ORDER BY day)::INT AS run
    FROM room_days r
    ANTI JOIN room_assignments s ON s.room_id = r.room_id AND day BETWEEN assigned_from AND assigned_to
)
SELECT room_code, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS empty_days
FROM empty
GROUP BY room_code, run
