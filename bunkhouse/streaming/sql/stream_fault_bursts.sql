WITH reported AS (
    SELECT reported_room_code AS room_code, request_date, count(DISTINCT maintenance_code) AS codes
    FROM event_feed
    WHERE row_type = 'maintenance' AND maintenance_code || reported_room_code || request_date IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT *, request_date - lag(request_date) OVER (PARTITION BY room_code ORDER BY request_date) AS gap FROM reported
)
SELECT room_code, min(request_date) AS first_day, max(request_date) AS last_day, sum(codes)::BIGINT AS reports
FROM (SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY room_code ORDER BY request_date) AS burst FROM gaps)
GROUP BY room_code, burst
HAVING reports > 1
