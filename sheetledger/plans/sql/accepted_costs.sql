-- uses: accepted_lines, company_costs, company_names
-- The costs of loaded mods, each with the reason for refusing it, or null if it is stored.
SELECT workbook_id, item_type, row_no, company, company_id, proj_no, task_no, event_no, item_no, cost,
       CASE WHEN NOT has_subtask THEN 'unknown_subtask' WHEN cost IS NULL THEN 'bad_amount'
            WHEN n_listed IS NULL THEN 'unknown_company' WHEN n_listed > 1 THEN 'ambiguous_company' END AS reason
FROM (
    SELECT workbook_id, 'work' AS item_type, row_no, company, cost FROM company_costs
    UNION ALL SELECT workbook_id, 'travel', row_no, company, cost FROM travel_lines
    UNION ALL SELECT workbook_id, 'expense', row_no, company, cost FROM expense_lines
)
JOIN accepted_lines USING (workbook_id, item_type, row_no)
LEFT JOIN company_names USING (company)
