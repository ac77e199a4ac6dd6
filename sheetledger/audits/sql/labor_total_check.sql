-- uses: numbered_labor_rows, labor_cells, labor_roster
WITH sums AS (
    SELECT workbook_id, row_no, sum(num) AS total FROM labor_cells JOIN labor_roster USING (workbook_id, col_no)
    GROUP BY ALL
)
SELECT workbook_id, row_no, work_no, stated_total, coalesce(total, 0) AS summed_hours,
       stated_total = 0 AS dropped_by_load
FROM numbered_labor_rows LEFT JOIN sums USING (workbook_id, row_no)
WHERE stop_col IS NOT NULL AND round(abs(stated_total - summed_hours), 9) > 0.001
