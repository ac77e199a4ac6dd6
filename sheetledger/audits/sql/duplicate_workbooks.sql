-- uses: filled_cells
WITH contents AS (
    SELECT workbook_id, count(*) AS n_cells,
           list([sheet, row_no::VARCHAR, col_no::VARCHAR, value] ORDER BY sheet, row_no, col_no) AS content
    FROM filled_cells
    GROUP BY workbook_id
)
SELECT workbook_id, min(workbook_id) OVER (PARTITION BY content) AS first_workbook_id,
       count(*) OVER (PARTITION BY content) AS n_copies, n_cells
FROM contents
