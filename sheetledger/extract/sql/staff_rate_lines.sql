-- uses: filled_cells
WITH listed AS (SELECT * FROM filled_cells WHERE sheet = 'Rates' AND row_no >= 10)
SELECT workbook_id, row_no, a.value AS name, b.value AS level, c.num AS rate
FROM listed a JOIN listed b USING (workbook_id, row_no) JOIN listed c USING (workbook_id, row_no)
WHERE a.col_no = 1 AND b.col_no = 2 AND c.col_no = 3
