-- uses: accepted_lines
SELECT workbook_id, item_type, row_no, deliv_name AS name, true AS active, false AS complete
FROM accepted_lines
WHERE has_subtask AND deliv_name IS NOT NULL
