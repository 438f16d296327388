WITH sorted AS (SELECT issue_type, list(repair_cost ORDER BY repair_cost) AS costs FROM maintenance_requests GROUP BY ALL),
limits AS (
    SELECT issue_type, costs[(len(costs) + 3) // 4] AS lower_quartile,
           costs[(3 * len(costs) + 3) // 4] AS upper_quartile,
           (upper_quartile + 3 * (upper_quartile - lower_quartile))::DECIMAL(12, 2) AS cost_limit
    FROM sorted
)
SELECT maintenance_id, issue_type, repair_cost, lower_quartile, upper_quartile, cost_limit
FROM maintenance_requests JOIN limits USING (issue_type)
WHERE repair_cost > cost_limit
