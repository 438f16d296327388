WITH bed_days AS (
    SELECT assignment_id, dormitory_id, room_code,
           unnest(generate_series(assigned_from, assigned_to, INTERVAL 1 DAY))::DATE AS day
    FROM room_assignments JOIN rooms USING (room_id)
),
entries AS (
    SELECT dormitory_id, day, (100 * arg_max(monthly_price, room_key))::BIGINT AS cents, 0 AS amount
    FROM bed_days
    LEFT JOIN dim_room ON dim_room.room_code = bed_days.room_code
        AND day BETWEEN effective_start_date AND coalesce(effective_end_date, DATE '9999-12-31')
    GROUP BY assignment_id, dormitory_id, day
    UNION ALL
    SELECT dormitory_id, payment_month, 0, amount_paid
    FROM payments JOIN room_assignments USING (assignment_id) JOIN rooms USING (room_id)
),
months AS (
    SELECT dorm_code, date_trunc('month', day)::DATE AS month_start, day(last_day(day)) AS days,
           coalesce(sum(cents), 0) AS earned_cents, sum(amount) AS amount, count(*) - count(cents) AS unpriced_bed_days
    FROM entries JOIN dormitories USING (dormitory_id)
    GROUP BY ALL
)
SELECT dorm_code, month_start, (((2 * earned_cents + days) // (2 * days))::BIGINT * 0.01)::DECIMAL(20, 2) AS earned,
       amount::DECIMAL(20, 2) AS billed, (earned - billed)::DECIMAL(20, 2) AS unbilled, unpriced_bed_days
FROM months
