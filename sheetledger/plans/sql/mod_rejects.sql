-- uses: mod_verdicts, accepted_lines, accepted_costs
SELECT workbook_id, item_type, row_no, company, reason, cost FROM accepted_costs WHERE reason != 'unknown_subtask'
UNION ALL
SELECT workbook_id, item_type, row_no, NULL, 'unknown_subtask', sum(cost)
FROM accepted_lines LEFT JOIN accepted_costs USING (workbook_id, item_type, row_no)
WHERE NOT has_subtask
GROUP BY workbook_id, item_type, row_no
UNION ALL
SELECT workbook_id, NULL, NULL, NULL, status, NULL FROM mod_verdicts WHERE status != 'loaded'
