-- uses: mod_verdicts, mod_items, mod_deliverables, accepted_costs, mod_rejects
SELECT workbook_id, status, stored_file_name AS file_name,
       (SELECT count(*) FROM mod_items i WHERE i.workbook_id = v.workbook_id) AS n_items,
       (SELECT count(*) FROM mod_deliverables d WHERE d.workbook_id = v.workbook_id) AS n_deliverables,
       (SELECT coalesce(sum(cost), 0) FROM accepted_costs c WHERE c.workbook_id = v.workbook_id AND reason IS NULL)
           AS stored_cost,
       (SELECT coalesce(sum(cost), 0) FROM mod_rejects r WHERE r.workbook_id = v.workbook_id) AS rejected_cost
FROM mod_verdicts v
