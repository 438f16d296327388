WITH deliveries AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS number FROM event_feed GROUP BY load_date
),
snapshots AS (
    SELECT * EXCLUDE (load_date) FROM event_feed JOIN deliveries USING (load_date)
    WHERE row_type = 'maintenance' AND maintenance_code IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY number, maintenance_code)
),
compared AS (
    SELECT number, maintenance_code,
    CASE WHEN a.line_id IS NULL THEN 'added' WHEN b.line_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    concat_ws(',',
        if(a.reported_by_student_code IS DISTINCT FROM b.reported_by_student_code, 'reported_by_student_code', NULL),
        if(a.reported_room_code IS DISTINCT FROM b.reported_room_code, 'reported_room_code', NULL),
        if(a.issue_type IS DISTINCT FROM b.issue_type, 'issue_type', NULL),
        if(a.request_date IS DISTINCT FROM b.request_date, 'request_date', NULL),
        if(a.completed_date IS DISTINCT FROM b.completed_date, 'completed_date', NULL),
        if(a.maintenance_status IS DISTINCT FROM b.maintenance_status, 'maintenance_status', NULL),
        if(a.repair_cost IS DISTINCT FROM b.repair_cost, 'repair_cost', NULL),
        if(a.maintenance_staff_code IS DISTINCT FROM b.maintenance_staff_code, 'maintenance_staff_code', NULL)
    ) AS differing
    FROM (SELECT * REPLACE (number + 1 AS number) FROM snapshots) a
    FULL JOIN snapshots b USING (number, maintenance_code)
)
SELECT load_date, maintenance_code, change_type, if(change_type = 'changed', differing, NULL) AS changed_columns
FROM compared JOIN deliveries USING (number)
WHERE number > 1 AND (change_type != 'changed' OR differing != '')
