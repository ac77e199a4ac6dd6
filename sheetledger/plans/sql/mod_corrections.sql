-- uses: mod_verdicts
-- For each stored mod that was sent again, the last sound workbook.
SELECT proj_no, task_no, event_no, max(workbook_id) AS workbook_id
FROM mod_verdicts SEMI JOIN budget_events USING (proj_no, task_no, event_no)
WHERE status = 'duplicate_mod'
GROUP BY ALL
