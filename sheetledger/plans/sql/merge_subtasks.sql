-- uses: mod_events, subtask_lines
WITH first_tasks AS (SELECT project_no, task_no, min(task_id) AS task_id FROM project_tasks GROUP BY ALL)
SELECT project_no, task_no, sub_no, name, active, is_new
FROM (
    SELECT project_no, task_no, sub_no, name, active, false AS is_new, sub_id AS place, 0 AS row_no
    FROM project_subtasks JOIN first_tasks USING (task_id)
    UNION ALL
    SELECT proj_no, task_no, sub_no, name, true, true, workbook_id, row_no
    FROM subtask_lines JOIN mod_events USING (workbook_id)
    WHERE sub_no IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY project_no, task_no, sub_no ORDER BY is_new, place, row_no) = 1
