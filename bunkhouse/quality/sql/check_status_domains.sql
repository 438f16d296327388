WITH found (load_date, column_name, bad_value) AS (
    SELECT load_date, 'room_status', room_status
    FROM master_feed WHERE row_type = 'room' AND room_status NOT IN ('Available', 'Maintenance')
    UNION ALL SELECT load_date, 'application_status', application_status
    FROM event_feed WHERE row_type = 'assignment' AND application_status NOT IN ('Approved', 'Rejected', 'Pending')
    UNION ALL SELECT load_date, 'payment_status', payment_status
    FROM event_feed WHERE row_type = 'assignment' AND payment_status NOT IN ('Paid', 'Pending')
    UNION ALL SELECT load_date, 'maintenance_status', maintenance_status
    FROM event_feed WHERE row_type = 'maintenance' AND maintenance_status NOT IN ('Open', 'Completed')
)
SELECT *, count(*) AS line_count FROM found GROUP BY ALL
