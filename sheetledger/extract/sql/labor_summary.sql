-- uses: work_items, staff_costs, company_costs
WITH entries AS (
    SELECT workbook_id, row_no, 'staff_hours' AS map_name, staff AS entry_name, arg_max(hours, col_no) AS amount
    FROM staff_costs WHERE staff IS NOT NULL AND hours IS NOT NULL GROUP BY workbook_id, row_no, staff
    UNION ALL
    SELECT workbook_id, row_no, 'staff_cost', staff, arg_max(cost, col_no)
    FROM staff_costs WHERE staff IS NOT NULL AND cost IS NOT NULL GROUP BY workbook_id, row_no, staff
    UNION ALL
    SELECT workbook_id, row_no, 'company_cost', company, cost FROM company_costs
)
SELECT workbook_id, row_no, map_name, entry_name, amount
FROM (SELECT workbook_id, row_no, unnest(['staff_hours', 'staff_cost', 'company_cost']) AS map_name FROM work_items)
LEFT JOIN entries USING (workbook_id, row_no, map_name)
