SELECT payment_month, payment_status, count(*) AS payments_count, sum(amount_paid)::DECIMAL(20, 2) AS total_amount
FROM payments
GROUP BY ALL
ORDER BY ALL
