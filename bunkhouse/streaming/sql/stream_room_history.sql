WITH sent AS (
    SELECT DISTINCT room_code, load_date,
           struct_pack(dorm_code, room_type_name, capacity, monthly_price, room_status) AS state
    FROM master_feed WHERE row_type = 'room' AND room_code IS NOT NULL
),
agreed AS (SELECT * FROM sent QUALIFY count(*) OVER (PARTITION BY room_code, load_date) = 1),
opened AS (
    SELECT * FROM agreed QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY room_code ORDER BY load_date)
)
SELECT room_code, load_date AS effective_start_date, state.*,
       lead(load_date) OVER (PARTITION BY room_code ORDER BY load_date) - 1 AS effective_end_date,
       effective_end_date IS NULL AS is_current
FROM opened
