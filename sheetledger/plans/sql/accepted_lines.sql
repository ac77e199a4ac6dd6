-- uses: mod_events, merge_subtasks, work_items, travel_lines, expense_lines
-- The work, travel and expense lines of loaded mods, and whether their subtask exists.
SELECT l.*, e.proj_no, e.task_no, e.event_no, s.sub_no IS NOT NULL AS has_subtask
FROM (
    SELECT workbook_id, 'work' AS item_type, row_no, sub_no, work_no AS item_no, work_name AS name, deliv_name
    FROM work_items
    UNION ALL SELECT workbook_id, 'travel', row_no, sub_no, travel_no, name, name FROM travel_lines
    UNION ALL SELECT workbook_id, 'expense', row_no, sub_no, expense_no, name, name FROM expense_lines
) l
JOIN mod_events e ON e.workbook_id = l.workbook_id
LEFT JOIN merge_subtasks s ON s.project_no = e.proj_no AND s.task_no = e.task_no AND s.sub_no = l.sub_no
