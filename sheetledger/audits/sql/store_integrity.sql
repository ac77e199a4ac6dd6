SELECT 'companies.class_id' AS link, count(*) AS n_rows, count(*) FILTER (class_id IS NULL) AS n_null,
       (SELECT count(*) FROM companies ANTI JOIN company_classes USING (class_id)
        WHERE NOT (class_id IS NULL)) AS n_orphans
FROM companies
UNION ALL
SELECT 'staff_rates.company_id', count(*), count(*) FILTER (company_id IS NULL),
       (SELECT count(*) FROM staff_rates ANTI JOIN companies USING (company_id)
        WHERE NOT (company_id IS NULL))
FROM staff_rates
UNION ALL
SELECT 'staff_rates.file_id', count(*), count(*) FILTER (file_id IS NULL),
       (SELECT count(*) FROM staff_rates ANTI JOIN stored_files USING (file_id)
        WHERE NOT (file_id IS NULL))
FROM staff_rates
UNION ALL
SELECT 'budget_events.file_id', count(*), count(*) FILTER (file_id IS NULL),
       (SELECT count(*) FROM budget_events ANTI JOIN stored_files USING (file_id)
        WHERE NOT (file_id IS NULL))
FROM budget_events
UNION ALL
SELECT 'budget_events.task_no', count(*), count(*) FILTER (task_no IS NULL OR proj_no IS NULL),
       (SELECT count(*) FROM budget_events
        ANTI JOIN project_tasks t ON t.task_no = budget_events.task_no AND project_no = proj_no
        WHERE NOT (task_no IS NULL OR proj_no IS NULL))
FROM budget_events
UNION ALL
SELECT 'project_subtasks.task_id', count(*), count(*) FILTER (task_id IS NULL),
       (SELECT count(*) FROM project_subtasks ANTI JOIN project_tasks USING (task_id)
        WHERE NOT (task_id IS NULL))
FROM project_subtasks
UNION ALL
SELECT 'project_items.sub_id', count(*), count(*) FILTER (sub_id IS NULL),
       (SELECT count(*) FROM project_items ANTI JOIN project_subtasks USING (sub_id)
        WHERE NOT (sub_id IS NULL))
FROM project_items
UNION ALL
SELECT 'deliverables.item_id', count(*), count(*) FILTER (item_id IS NULL OR item_type IS NULL),
       (SELECT count(*) FROM deliverables ANTI JOIN project_items USING (item_id, item_type)
        WHERE NOT (item_id IS NULL OR item_type IS NULL))
FROM deliverables
UNION ALL
SELECT 'budget_costs.item_id', count(*), count(*) FILTER (item_id IS NULL OR item_type IS NULL),
       (SELECT count(*) FROM budget_costs ANTI JOIN project_items USING (item_id, item_type)
        WHERE NOT (item_id IS NULL OR item_type IS NULL))
FROM budget_costs
UNION ALL
SELECT 'budget_costs.company_id', count(*), count(*) FILTER (company_id IS NULL),
       (SELECT count(*) FROM budget_costs ANTI JOIN companies USING (company_id)
        WHERE NOT (company_id IS NULL))
FROM budget_costs
UNION ALL
SELECT 'budget_costs.event_id', count(*), count(*) FILTER (event_id IS NULL),
       (SELECT count(*) FROM budget_costs ANTI JOIN budget_events USING (event_id)
        WHERE NOT (event_id IS NULL))
FROM budget_costs
