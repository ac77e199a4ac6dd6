WITH tasks AS (
    SELECT task_id, min(task_id) OVER (PARTITION BY project_no, task_no) AS survivor FROM project_tasks
), subtasks AS (
    SELECT sub_id, task_id, coalesce(tasks.survivor, task_id) AS parent,
           min(sub_id) OVER (PARTITION BY coalesce(tasks.survivor, task_id), sub_no) AS survivor
    FROM project_subtasks LEFT JOIN tasks USING (task_id)
), entries AS (
    SELECT 'project_tasks' AS table_name, task_id AS row_id, survivor FROM tasks
    UNION ALL SELECT 'project_subtasks', sub_id, survivor FROM subtasks
    UNION ALL SELECT 'staff_rates', staff_id,
        min(staff_id) OVER (PARTITION BY name, level, rate, company_id, effective_date, file_id) FROM staff_rates
    UNION ALL SELECT 'deliverables', deliv_id,
        min(deliv_id) OVER (PARTITION BY name, active, item_id, complete, item_type) FROM deliverables
    UNION ALL SELECT 'budget_costs', cost_id,
        min(cost_id) OVER (PARTITION BY item_type, item_id, company_id, cost, event_id) FROM budget_costs
)
SELECT table_name, NULL::VARCHAR AS item_type, row_id, 'merged' AS action, survivor AS target_id
FROM entries WHERE row_id != survivor
UNION ALL
SELECT 'project_subtasks', NULL, sub_id, 'moved', parent FROM subtasks WHERE sub_id = survivor AND parent != task_id
UNION ALL
SELECT 'project_items', item_type, item_id, 'moved', survivor
FROM project_items JOIN subtasks USING (sub_id) WHERE sub_id != survivor
