-- uses: mod_corrections
-- The costs of corrected mods, and whether their item is left without any.
SELECT workbook_id, budget_costs.*, bool_and(workbook_id IS NOT NULL) OVER (PARTITION BY item_type, item_id) AS was_last
FROM budget_costs
LEFT JOIN (FROM budget_events JOIN mod_corrections USING (proj_no, task_no, event_no)) USING (event_id)
QUALIFY workbook_id IS NOT NULL
