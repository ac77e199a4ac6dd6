-- uses: mod_verdicts
SELECT workbook_id, proj_no, task_no, event_no, start_date, end_date, 'mod' AS event_type, 2 AS file_type_id,
       stored_file_name AS file_name
FROM mod_verdicts
WHERE status = 'loaded'
