SELECT line_id, load_date, row_type, assignment_code AS code, assigned_from AS start_date, assigned_to AS end_date,
       (assigned_from - assigned_to)::INT AS days_early
FROM event_feed WHERE row_type = 'assignment' AND assigned_to < assigned_from
UNION ALL
SELECT line_id, load_date, row_type, maintenance_code, request_date, completed_date,
       (request_date - completed_date)::INT
FROM event_feed WHERE row_type = 'maintenance' AND completed_date < request_date
