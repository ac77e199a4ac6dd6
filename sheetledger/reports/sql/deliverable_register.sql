SELECT deliv_id, d.name, item_type, item_no, sub_no, task_no, project_no, count(b.cost) AS n_costs,
       sum(b.cost)::DOUBLE AS cost
FROM deliverables d
LEFT JOIN project_items USING (item_type, item_id)
LEFT JOIN project_subtasks USING (sub_id)
LEFT JOIN project_tasks USING (task_id)
LEFT JOIN budget_costs b USING (item_type, item_id)
WHERE d.active AND complete IS NOT TRUE
GROUP BY ALL
