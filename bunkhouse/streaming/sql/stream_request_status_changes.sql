WITH followed AS (
    SELECT line_id, load_date, maintenance_code,
           lag(maintenance_status) OVER (PARTITION BY maintenance_code ORDER BY line_id) AS old_status,
           maintenance_status AS new_status
    FROM event_feed
    WHERE row_type = 'maintenance' AND maintenance_code IS NOT NULL AND maintenance_status IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY maintenance_code ORDER BY line_id)::INT AS change_number,
       old_status = 'Completed' AND new_status = 'Open' AS reopened
FROM followed
WHERE old_status != new_status
