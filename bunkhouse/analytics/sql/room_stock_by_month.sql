WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(effective_start_date)), DATE '2026-06-01', INTERVAL 1 MONTH))
        ::DATE AS month_start
    FROM dim_room
),
counted AS (
    SELECT * FROM months
    JOIN dim_room ON month_start BETWEEN effective_start_date AND coalesce(effective_end_date, DATE 'infinity')
    QUALIFY room_key = max(room_key) OVER (PARTITION BY room_code, month_start)
)
SELECT month_start, room_type_name, count(*) AS rooms_count, sum(capacity)::BIGINT AS beds,
       count(*) FILTER (room_status = 'Maintenance') AS under_maintenance,
       (sign(sum(monthly_price)) * (((200 * abs(sum(monthly_price)))::BIGINT + count(*)) // (2 * count(*))) * 0.01)
           ::DECIMAL(10, 2) AS avg_price
FROM counted
GROUP BY ALL
