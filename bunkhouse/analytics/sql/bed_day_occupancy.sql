WITH nights AS (
    SELECT dormitory_id, unnest(generate_series(assigned_from, assigned_to, INTERVAL 1 DAY))::DATE AS day
    FROM room_assignments JOIN rooms USING (room_id)
),
used AS (
    SELECT dormitory_id, date_trunc('month', day)::DATE AS month_start, sum(beds)::BIGINT AS bed_days, max(beds) AS peak
    FROM (SELECT dormitory_id, day, count(*) AS beds FROM nights GROUP BY ALL)
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM used))::DATE
        AS month_start
    FROM (SELECT dormitory_id, sum(capacity)::BIGINT AS beds FROM rooms GROUP BY ALL)
)
SELECT dorm_code, month_start, coalesce(bed_days, 0) AS used_bed_days,
       beds * day(last_day(month_start)) AS offered_bed_days, coalesce(peak, 0) AS peak_beds,
       ((20000 * used_bed_days + offered_bed_days) // (2 * offered_bed_days) * 0.01)::DECIMAL(12, 2) AS occupancy_rate
FROM grid LEFT JOIN used USING (dormitory_id, month_start) JOIN dormitories USING (dormitory_id)
