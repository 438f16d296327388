WITH billed AS (
    SELECT dorm_code, date_trunc('month', payment_month)::DATE AS month, sum(amount_paid) AS amount
    FROM payments JOIN room_assignments USING (assignment_id) JOIN rooms USING (room_id)
    JOIN dormitories USING (dormitory_id)
    GROUP BY ALL
),
grid AS (
    SELECT DISTINCT dorm_code,
           unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM billed))::DATE AS month_start
    FROM billed
),
sums AS (
    SELECT dorm_code, month_start, sum(if(back = 0, amount, 0))::DECIMAL(20, 2) AS revenue,
           sum(if(back >= 0 AND year(month) = year(month_start), amount, 0))::DECIMAL(20, 2) AS year_to_date,
           sum(if(back BETWEEN 0 AND 11, amount, 0))::DECIMAL(20, 2) AS trailing_year,
           CASE WHEN month_start - INTERVAL 1 YEAR >= (SELECT min(month) FROM billed)
                THEN sum(if(back = 12, amount, 0))::DECIMAL(20, 2) END AS year_before
    FROM (SELECT *, date_diff('month', month, month_start) AS back FROM grid JOIN billed USING (dorm_code))
    GROUP BY dorm_code, month_start
)
SELECT *, ((sign(revenue - year_before) * (
           (20000 * (100 * abs(revenue - year_before))::HUGEINT + (100 * year_before)::HUGEINT)
           // nullif(200 * year_before, 0)::HUGEINT
       ))::BIGINT * 0.01)::DECIMAL(20, 2) AS growth_rate
FROM sums
