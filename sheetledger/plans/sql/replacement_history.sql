-- uses: mod_corrections, replaced_costs, replaced_rates
WITH emptied AS (
    SELECT item_type, item_id, min(workbook_id) AS workbook_id FROM replaced_costs WHERE was_last GROUP BY ALL
)
SELECT 'budget_costs' AS table_name, item_type, cost_id AS row_id, workbook_id AS replaced_by FROM replaced_costs
UNION ALL
SELECT 'budget_events', NULL, event_id, workbook_id
FROM budget_events JOIN mod_corrections USING (proj_no, task_no, event_no)
UNION ALL
SELECT 'deliverables', item_type, deliv_id, workbook_id FROM deliverables JOIN emptied USING (item_type, item_id)
UNION ALL
SELECT 'project_items', item_type, item_id, workbook_id FROM project_items JOIN emptied USING (item_type, item_id)
UNION ALL
SELECT 'staff_rates', NULL, staff_id, workbook_id FROM replaced_rates
