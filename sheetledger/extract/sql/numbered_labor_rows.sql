-- uses: labor_cells
SELECT b.workbook_id, b.row_no, trunc(b.num)::INTEGER AS sub_no, b.label AS work_no, c.value AS work_name,
       d.value AS deliv_name, e.num AS stated_total, b.stop_col
FROM labor_cells b
LEFT JOIN labor_cells c ON c.workbook_id = b.workbook_id AND c.row_no = b.row_no AND c.col_no = 3
LEFT JOIN labor_cells d ON d.workbook_id = b.workbook_id AND d.row_no = b.row_no AND d.col_no = 4
LEFT JOIN labor_cells e ON e.workbook_id = b.workbook_id AND e.row_no = b.row_no AND e.col_no = 5
WHERE b.col_no = 2 AND b.row_no BETWEEN 7 AND b.stop_row - 4
