-- uses: mod_headers, rate_headers
SELECT workbook_id, kind, file_id, file_name, path, n_rows
FROM (
    SELECT workbook_id, 'mod' AS kind, file_id, count(*) AS n_rows
    FROM mod_headers JOIN budget_events USING (proj_no, task_no, event_no)
    GROUP BY ALL
    UNION ALL
    SELECT workbook_id, 'rate_sheet', file_id, count(*)
    FROM rate_headers h JOIN staff_rates r ON r.company_id = h.company_id AND r.effective_date = h.effect_date
    GROUP BY ALL
)
LEFT JOIN stored_files USING (file_id)
