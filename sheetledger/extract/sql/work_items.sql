-- uses: numbered_labor_rows
SELECT workbook_id, row_no, sub_no, work_no, work_name, deliv_name
FROM numbered_labor_rows
WHERE stated_total IS NULL OR stated_total != 0
