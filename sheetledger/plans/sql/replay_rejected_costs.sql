-- uses: accepted_costs, company_name_suggestions
SELECT workbook_id, item_type, row_no, company, cost,
       IF(suggested_company_id IS NULL, 'still_rejected', 'recovered') AS status,
       suggested_company_id AS company_id,
       IF(suggested_company_id IS NULL, NULL, proj_no) AS proj_no,
       IF(suggested_company_id IS NULL, NULL, task_no) AS task_no,
       IF(suggested_company_id IS NULL, NULL, event_no) AS event_no,
       IF(suggested_company_id IS NULL, NULL, item_no) AS item_no
FROM accepted_costs LEFT JOIN company_name_suggestions USING (company)
WHERE reason = 'unknown_company'
