-- uses: mod_corrections, replaced_costs, replaced_rates, staff_rate_lines
-- uses: subtask_lines, company_costs, work_items, travel_lines, expense_lines, company_names
WITH subtasks AS (
    SELECT project_no AS proj_no, task_no, sub_no
    FROM project_subtasks
    JOIN (SELECT project_no, task_no, min(task_id) AS task_id FROM project_tasks GROUP BY ALL) USING (task_id)
    UNION SELECT proj_no, task_no, sub_no FROM subtask_lines JOIN mod_corrections USING (workbook_id)
),
added_costs AS (
    SELECT workbook_id, cost
    FROM (
        SELECT workbook_id, sub_no, company, cost FROM company_costs JOIN work_items USING (workbook_id, row_no)
        UNION ALL SELECT workbook_id, sub_no, company, cost FROM travel_lines
        UNION ALL SELECT workbook_id, sub_no, company, cost FROM expense_lines
    )
    JOIN mod_corrections USING (workbook_id)
    JOIN subtasks USING (proj_no, task_no, sub_no)
    JOIN company_names USING (company)
    WHERE cost IS NOT NULL AND n_listed = 1
)
SELECT workbook_id, 'mod' AS kind,
       (SELECT count(*) FROM replaced_costs c WHERE c.workbook_id = m.workbook_id) AS n_removed,
       (SELECT count(*) FROM added_costs c WHERE c.workbook_id = m.workbook_id) AS n_added,
       (SELECT coalesce(sum(cost), 0)::DOUBLE FROM replaced_costs c WHERE c.workbook_id = m.workbook_id) AS old_amount,
       (SELECT coalesce(sum(cost), 0) FROM added_costs c WHERE c.workbook_id = m.workbook_id) AS new_amount,
       (SELECT count(DISTINCT (item_type, item_id)) FROM replaced_costs c JOIN project_items USING (item_type, item_id)
        WHERE c.workbook_id = m.workbook_id AND was_last) AS n_items_removed
FROM mod_corrections m
UNION ALL
SELECT workbook_id, 'rate_sheet', count(*),
       (SELECT count(l.rate) FROM staff_rate_lines l WHERE l.workbook_id = r.workbook_id),
       coalesce(sum(rate), 0)::DOUBLE,
       (SELECT sum(l.rate) FROM staff_rate_lines l WHERE l.workbook_id = r.workbook_id), 0
FROM replaced_rates r
GROUP BY workbook_id
