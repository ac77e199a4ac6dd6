-- uses: filled_cells
-- The cells of the labor sheets, each with its workbook's two end markers.
SELECT *,
       min(IF(row_no = 8 AND value = '-', col_no, NULL)) OVER (PARTITION BY workbook_id) AS stop_col,
       min(IF(row_no >= 7 AND col_no = 3 AND value = '.', row_no, NULL)) OVER (PARTITION BY workbook_id) AS stop_row
FROM filled_cells
WHERE sheet = 'Labor Hours and Deliverables'
