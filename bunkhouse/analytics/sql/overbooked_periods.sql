WITH nights AS (
    SELECT room_code, capacity, unnest(generate_series(assigned_from, assigned_to, INTERVAL 1 DAY))::DATE AS day
    FROM room_assignments JOIN rooms USING (room_id)
),
overbooked AS (
    SELECT room_code, capacity, day, count(*) AS stays,
           day - row_number() OVER (PARTITION BY room_code ORDER BY day)::INT AS run
    FROM nights
    GROUP BY room_code, capacity, day
    HAVING count(*) > capacity
)
SELECT room_code, min(day) AS first_day, max(day) AS last_day, capacity, max(stays) AS peak_stays,
       sum(stays - capacity)::BIGINT AS excess_bed_days
FROM overbooked
GROUP BY room_code, capacity, run
