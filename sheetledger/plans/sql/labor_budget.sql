-- uses: accepted_costs
SELECT workbook_id, row_no, company_id, proj_no, task_no, event_no, item_no, cost
FROM accepted_costs
WHERE reason IS NULL AND item_type = 'work'
