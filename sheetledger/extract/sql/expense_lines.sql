-- uses: filled_cells
WITH listed AS (SELECT * FROM filled_cells WHERE sheet = 'Expenses' AND row_no >= 19)
SELECT workbook_id, row_no, a.label AS expense_no, trunc(a.num)::INTEGER AS sub_no, b.value AS company,
       d.value AS name, amount.num AS cost
FROM listed a
JOIN listed b USING (workbook_id, row_no)
JOIN listed d USING (workbook_id, row_no)
JOIN listed amount USING (workbook_id, row_no)
WHERE a.col_no = 1 AND b.col_no = 2 AND d.col_no = 4 AND amount.col_no = 7
