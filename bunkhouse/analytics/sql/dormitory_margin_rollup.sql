WITH entries AS (
    SELECT room_id, year(assigned_from)::INT AS year_number, amount_paid AS earned, 0 AS spent
    FROM payments JOIN room_assignments USING (assignment_id)
    UNION ALL SELECT room_id, year(request_date)::INT, 0, repair_cost FROM maintenance_requests
)
SELECT year_number,
       CASE WHEN city IS NULL THEN 'all' WHEN district IS NULL THEN 'city' WHEN dorm_code IS NULL THEN 'district'
            ELSE 'dormitory' END AS level_name,
       city, district, dorm_code, sum(earned)::DECIMAL(20, 2) AS revenue, sum(spent)::DECIMAL(20, 2) AS repair_cost,
       sum(earned - spent)::DECIMAL(20, 2) AS margin
FROM entries JOIN rooms USING (room_id) JOIN dormitories USING (dormitory_id)
GROUP BY year_number, ROLLUP (city, district, dorm_code)
