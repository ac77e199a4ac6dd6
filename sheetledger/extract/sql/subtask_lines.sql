-- uses: filled_cells
SELECT workbook_id, row_no, IF(b.num = trunc(b.num), b.num, NULL)::INTEGER AS sub_no, c.value AS name
FROM filled_cells b JOIN filled_cells c USING (workbook_id, sheet, row_no)
WHERE sheet = 'Task Order Setup' AND row_no >= 7 AND b.col_no = 2 AND c.col_no = 3 AND c.value != '.'
