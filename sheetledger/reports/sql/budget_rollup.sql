WITH placed AS (
    SELECT t.task_id IS NOT NULL AS assigned, project_no, task_no, sub_no, cost AS amount
    FROM budget_costs
    LEFT JOIN project_items USING (item_type, item_id)
    LEFT JOIN project_subtasks s USING (sub_id)
    LEFT JOIN project_tasks t ON t.task_id = s.task_id
    WHERE cost IS NOT NULL
)
SELECT 'subtask' AS grain, project_no, task_no, sub_no, count(*) AS n_costs, sum(amount)::DOUBLE AS cost
FROM placed WHERE assigned GROUP BY project_no, task_no, sub_no
UNION ALL
SELECT 'task', project_no, task_no, NULL, count(*), sum(amount) FROM placed WHERE assigned GROUP BY project_no, task_no
UNION ALL
SELECT 'project', project_no, NULL, NULL, count(*), sum(amount) FROM placed WHERE assigned GROUP BY project_no
UNION ALL
SELECT 'unassigned', NULL, NULL, NULL, count(*), coalesce(sum(amount), 0) FROM placed WHERE NOT assigned
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), coalesce(sum(amount), 0) FROM placed
