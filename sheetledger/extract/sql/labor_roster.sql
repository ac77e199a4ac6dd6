-- uses: labor_cells
SELECT workbook_id, col_no, max(value) FILTER (row_no = 7) AS company, max(value) FILTER (row_no = 8) AS staff,
       max(num) FILTER (row_no = 9) AS rate
FROM labor_cells
WHERE row_no BETWEEN 7 AND 9 AND col_no >= 6 AND col_no < stop_col
GROUP BY workbook_id, col_no
