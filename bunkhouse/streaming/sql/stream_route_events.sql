SELECT load_date, if(row_type IN ('assignment', 'maintenance'), row_type, 'ignored') AS route, count(*) AS line_count,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       coalesce(sum(amount_paid) FILTER (row_type = 'assignment'), sum(repair_cost) FILTER (row_type = 'maintenance'), 0)
           ::DECIMAL(20, 2) AS amount
FROM event_feed
GROUP BY ALL
