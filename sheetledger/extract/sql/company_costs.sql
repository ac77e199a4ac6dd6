-- uses: staff_costs
SELECT workbook_id, row_no, company, work_no, sum(cost) AS cost
FROM staff_costs
WHERE company IS NOT NULL AND cost IS NOT NULL
GROUP BY workbook_id, row_no, company, work_no
