WITH candidates AS (
    SELECT payment_code, assignment_id, payment_month, amount_paid, payment_status, line_id AS last_line_id
    FROM event_feed JOIN room_assignments USING (assignment_code)
    WHERE row_type = 'assignment' AND length(payment_code) <= 20 AND payment_month IS NOT NULL AND amount_paid >= 0
        AND payment_status IN ('Paid', 'Pending')
    UNION ALL
    SELECT payment_code, assignment_id, payment_month, amount_paid, payment_status, NULL FROM payments
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY payment_code ORDER BY last_line_id DESC NULLS LAST) = 1
