SELECT event_id, company_id, proj_no, task_no, event_no, c.name AS company, k.abrv AS company_class,
       coalesce(sum(cost) FILTER (item_type = 'work'), 0)::DOUBLE AS labor_cost,
       coalesce(sum(cost) FILTER (item_type = 'travel'), 0)::DOUBLE AS travel_cost,
       coalesce(sum(cost) FILTER (item_type = 'expense'), 0)::DOUBLE AS expense_cost,
       sum(cost)::DOUBLE AS total_cost
FROM budget_costs
JOIN budget_events USING (event_id)
LEFT JOIN companies c USING (company_id)
LEFT JOIN company_classes k USING (class_id)
WHERE cost IS NOT NULL AND item_type IN ('work', 'travel', 'expense')
GROUP BY ALL
