SELECT * EXCLUDE (line_id) FROM event_feed WHERE row_type IN ('assignment', 'maintenance')
