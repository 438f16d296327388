SELECT payment_id, rooms.room_code, payment_month, amount_paid, room_key, version.monthly_price AS price_then,
       rooms.monthly_price AS price_now, (amount_paid - version.monthly_price)::DECIMAL(12, 2) AS difference
FROM payments JOIN room_assignments USING (assignment_id) JOIN rooms USING (room_id)
LEFT JOIN dim_room version ON version.room_code = rooms.room_code
    AND payment_month BETWEEN effective_start_date AND coalesce(effective_end_date, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY room_key DESC) = 1
