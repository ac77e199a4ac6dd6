-- uses: rate_headers, staff_rate_lines
-- The stored rates whose sheet was sent again, each with the last such workbook that has a rate.
SELECT workbook_id, staff_rates.*
FROM staff_rates JOIN (
    SELECT company_id, effect_date AS effective_date, max(workbook_id) AS workbook_id
    FROM rate_headers
    WHERE status = 'ok' AND workbook_id IN (SELECT workbook_id FROM staff_rate_lines WHERE rate IS NOT NULL)
    GROUP BY ALL
) USING (company_id, effective_date)
