WITH budgets AS (
    SELECT event_id, proj_no, start_date, end_date, sum(cost)::DOUBLE / (end_date - start_date + 1) AS per_day
    FROM budget_events JOIN budget_costs USING (event_id)
    WHERE cost IS NOT NULL AND start_date <= end_date
    GROUP BY event_id, proj_no, start_date, end_date
)
SELECT proj_no, date_trunc('month', funded_day)::DATE AS month_start, count(DISTINCT event_id) AS n_mods,
       fsum(per_day) AS planned_cost
FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS funded_day FROM budgets)
GROUP BY ALL
