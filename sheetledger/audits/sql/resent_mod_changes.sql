-- uses: filled_cells, mod_headers
WITH resends AS (
    SELECT workbook_id, min(workbook_id) OVER (PARTITION BY proj_no, task_no, event_no) AS first_workbook_id
    FROM mod_headers
    WHERE status = 'ok'
    QUALIFY workbook_id != first_workbook_id
)
SELECT workbook_id, sheet, row_no, col_no, first_workbook_id, old_value, new_value
FROM (SELECT r.*, sheet, row_no, col_no, value AS old_value
      FROM resends r JOIN filled_cells c ON c.workbook_id = r.first_workbook_id)
FULL JOIN (SELECT r.*, sheet, row_no, col_no, value AS new_value FROM resends r JOIN filled_cells USING (workbook_id))
    USING (workbook_id, first_workbook_id, sheet, row_no, col_no)
WHERE old_value IS DISTINCT FROM new_value
