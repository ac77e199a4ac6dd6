-- uses: filled_cells
WITH listed AS (SELECT * FROM filled_cells WHERE sheet = 'Rates' AND row_no >= 8)
SELECT workbook_id, row_no, d.value AS level, e.num AS rate
FROM listed d JOIN listed e USING (workbook_id, row_no)
WHERE d.col_no = 4 AND e.col_no = 5
