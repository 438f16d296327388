WITH latest AS (
    SELECT room_code, feature_codes FROM master_feed WHERE row_type = 'room'
    QUALIFY load_date = max(load_date) OVER (PARTITION BY room_code)
),
listed AS (
    SELECT DISTINCT room_code, feature_code
    FROM (SELECT room_code, unnest(string_split(feature_codes, '|')) AS feature_code FROM latest)
    WHERE feature_code != ''
),
earned AS (
    SELECT room_code, coalesce(sum(amount_paid), 0) AS amount
    FROM rooms LEFT JOIN room_assignments USING (room_id) LEFT JOIN payments USING (assignment_id)
    GROUP BY ALL
)
SELECT feature_code, count(*) AS rooms_count, sum(amount)::DECIMAL(20, 2) AS revenue,
       sum(amount::DOUBLE / features) AS shared_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY room_code) AS features FROM listed) JOIN earned USING (room_code)
GROUP BY ALL
