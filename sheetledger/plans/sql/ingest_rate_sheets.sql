-- uses: rate_headers, staff_rate_lines
WITH verdicts AS (
    SELECT workbook_id, company_id, effect_date, string_split(stored_file_name, '.')[1] AS file_name,
           CASE WHEN status != 'ok' THEN status
                WHEN EXISTS (SELECT 1 FROM staff_rates s
                             WHERE s.company_id = h.company_id AND s.effective_date = h.effect_date)
                  OR EXISTS (SELECT 1 FROM rate_headers o JOIN staff_rate_lines l USING (workbook_id)
                             WHERE o.company_id = h.company_id AND o.effect_date = h.effect_date
                               AND o.workbook_id < h.workbook_id AND l.rate IS NOT NULL)
                    THEN 'duplicate_rate_sheet'
                ELSE 'loaded' END AS status
    FROM rate_headers h
)
SELECT v.workbook_id, status, company_id, effect_date, file_name, count(rate) AS n_stored,
       coalesce(sum(rate), 0) AS rate_sum, count(row_no) - count(rate) AS n_rejected
FROM verdicts v LEFT JOIN staff_rate_lines l ON l.workbook_id = IF(status = 'loaded', v.workbook_id, NULL)
GROUP BY ALL
