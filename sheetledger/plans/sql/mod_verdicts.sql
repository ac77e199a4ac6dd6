-- uses: mod_headers, labor_cells, work_items, staff_costs, travel_lines, expense_lines
-- The mod headers with the status that the load gives each workbook.
WITH bad_numbers AS (
    SELECT workbook_id FROM work_items WHERE work_no IS NULL
    UNION SELECT workbook_id FROM travel_lines WHERE travel_no IS NULL
    UNION SELECT workbook_id FROM expense_lines WHERE expense_no IS NULL
    UNION SELECT workbook_id FROM staff_costs WHERE hours IS NULL
    UNION SELECT workbook_id FROM labor_cells WHERE row_no = 9 AND col_no >= 6 AND col_no < stop_col AND num IS NULL
),
checked AS (
    SELECT * REPLACE (
        CASE WHEN status != 'ok' THEN status
             WHEN workbook_id NOT IN (SELECT workbook_id FROM labor_cells WHERE stop_col + stop_row IS NOT NULL)
                 THEN 'missing_marker'
             WHEN workbook_id IN (SELECT workbook_id FROM bad_numbers) THEN 'bad_number'
             ELSE 'ok' END AS status)
    FROM mod_headers
)
SELECT * REPLACE (
    CASE WHEN status != 'ok' THEN status
         WHEN workbook_id > min(workbook_id) OVER (PARTITION BY status, proj_no, task_no, event_no)
              OR EXISTS (SELECT 1 FROM budget_events e
                         WHERE e.proj_no = c.proj_no AND e.task_no = c.task_no AND e.event_no = c.event_no)
             THEN 'duplicate_mod'
         ELSE 'loaded' END AS status)
FROM checked c
