-- uses: mod_verdicts
SELECT project_no, task_no, name, active, is_new
FROM (
    SELECT project_no, task_no, name, active, false AS is_new, task_id AS place FROM project_tasks
    UNION ALL
    SELECT proj_no, task_no, name, true, true, workbook_id FROM mod_verdicts WHERE status = 'loaded'
)
QUALIFY row_number() OVER (PARTITION BY project_no, task_no ORDER BY is_new, place) = 1
