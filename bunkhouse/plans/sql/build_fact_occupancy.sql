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
SELECT strftime(month, '%Y%m%d')::INT AS date_key, dorm_code, room_code, occupied::INT AS occupied_beds,
       capacity AS room_capacity, greatest(capacity - occupied, 0)::INT AS available_beds,
       (rate_hundredths * 0.01)::DECIMAL(12, 2) AS occupancy_rate, billed::DECIMAL(12, 2) AS monthly_revenue
FROM fact
