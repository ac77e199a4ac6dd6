-- uses: accepted_lines
SELECT workbook_id, item_type, row_no, proj_no AS project_no, task_no, sub_no, item_no, name
FROM accepted_lines
WHERE has_subtask
