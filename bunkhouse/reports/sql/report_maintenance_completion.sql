SELECT issue_type, count(*) AS requests_count,
       count(*) FILTER (maintenance_status = 'Completed') AS completed_requests,
       (((200 * sum(completed_date - request_date) + count(completed_date)) // (2 * count(completed_date)))::BIGINT
           * 0.01)::DECIMAL(10, 2) AS avg_completion_days
FROM maintenance_requests
GROUP BY ALL
ORDER BY requests_count DESC, issue_type
