WITH judged AS (
    SELECT line_id, load_date, row_type, assignment_code IS NOT NULL AS housed,
        CASE row_type WHEN 'assignment' THEN application_code ELSE maintenance_code END AS code,
        CASE row_type
        WHEN 'assignment' THEN CASE
            WHEN application_code || student_code || preferred_room_type || application_date || application_status
                    IS NULL
                OR housed AND room_code || assigned_from || assigned_to || assigned_by_staff_code || payment_code
                    || payment_month || amount_paid || payment_status IS NULL THEN 'null'
            WHEN length(application_code) > 20 OR length(application_status) > 30 OR housed
                AND (length(assignment_code) > 20 OR length(payment_code) > 20 OR length(payment_status) > 30)
                THEN 'length'
            WHEN housed AND amount_paid < 0 THEN 'range'
            WHEN application_status NOT IN ('Approved', 'Rejected', 'Pending')
                OR housed AND payment_status NOT IN ('Paid', 'Pending') THEN 'status'
            WHEN housed AND assigned_to < assigned_from THEN 'dates' END
        WHEN 'maintenance' THEN CASE
            WHEN maintenance_code || reported_by_student_code || reported_room_code || issue_type || request_date
                || maintenance_status || repair_cost || maintenance_staff_code IS NULL THEN 'null'
            WHEN length(maintenance_code) > 20 OR length(issue_type) > 50 OR length(maintenance_status) > 30
                THEN 'length'
            WHEN repair_cost < 0 THEN 'range'
            WHEN maintenance_status NOT IN ('Open', 'Completed') THEN 'status'
            WHEN completed_date < request_date THEN 'dates' END
        ELSE 'ignored' END AS fault
    FROM event_feed
)
SELECT line_id, load_date,
       coalesce(fault, if(line_id < max(line_id) OVER (PARTITION BY load_date, row_type, code, fault), 'repeat', 'clean'))
           AS verdict
FROM judged
