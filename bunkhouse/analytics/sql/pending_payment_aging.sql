WITH aged AS (
    SELECT student_code, payment_month, payment_status = 'Pending' AS pending, if(pending, amount_paid, 0) AS owed,
           DATE '2026-06-01' - payment_month AS age
    FROM payments JOIN room_assignments USING (assignment_id) JOIN applications USING (application_id)
    JOIN students USING (student_id)
)
SELECT student_code, count(*) FILTER (pending) AS pending_count, sum(owed)::DECIMAL(20, 2) AS pending_total,
       sum(if(age < 0, owed, 0))::DECIMAL(20, 2) AS not_due,
       sum(if(age BETWEEN 0 AND 30, owed, 0))::DECIMAL(20, 2) AS days_0_30,
       sum(if(age BETWEEN 31 AND 90, owed, 0))::DECIMAL(20, 2) AS days_31_90,
       sum(if(age > 90, owed, 0))::DECIMAL(20, 2) AS days_over_90,
       min(payment_month) FILTER (pending) AS oldest_month, max(payment_month) FILTER (NOT pending) AS last_paid_month
FROM aged
GROUP BY ALL
HAVING pending_count > 0
