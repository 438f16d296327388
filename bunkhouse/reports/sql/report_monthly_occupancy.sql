WITH started AS (
    SELECT room_id, date_trunc('month', assigned_from)::DATE AS month, count(payment_id) AS beds,
           sum(amount_paid) AS revenue
    FROM room_assignments LEFT JOIN payments USING (assignment_id)
    GROUP BY ALL
),
grid AS (
    SELECT rooms.*, unnest((SELECT list(DISTINCT month) FROM started)) AS month FROM rooms
),
fact AS (
    SELECT month, dorm_code, dorm_name, room_code, capacity, coalesce(beds, 0) AS occupied,
           coalesce(revenue, 0) AS billed, (20000 * occupied + capacity) // (2 * capacity) AS rate_hundredths
    FROM grid LEFT JOIN started USING (room_id, month) JOIN dormitories USING (dormitory_id)
)
SELECT year(month)::INT AS year_number, month(month)::INT AS month_number, dorm_name,
       sum(occupied)::BIGINT AS occupied_beds, sum(capacity)::BIGINT AS room_capacity,
       (((2 * sum(rate_hundredths) + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_occupancy_rate,
       sum(billed)::DECIMAL(20, 2) AS monthly_revenue
FROM fact
GROUP BY ALL
ORDER BY ALL
