-- uses: labor_cells, work_items, labor_roster
SELECT workbook_id, row_no, col_no, work_no, company, staff, num AS hours, rate, num * rate AS cost
FROM labor_cells JOIN work_items USING (workbook_id, row_no) JOIN labor_roster USING (workbook_id, col_no)
