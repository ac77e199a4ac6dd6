-- uses: filled_cells, cell_dates, company_names
WITH sound AS (
    SELECT workbook_id, dates[1] AS effect_date,
           regexp_replace(string_split(value, ':')[2], '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS company
    FROM filled_cells JOIN cell_dates USING (workbook_id, sheet)
    WHERE sheet = 'Rates' AND row_no = 4 AND col_no = 2 AND contains(value, ':') AND dates[1] IS NOT NULL
)
SELECT workbook_id,
       CASE WHEN company IS NULL THEN 'bad_header' WHEN n_listed IS NULL THEN 'unknown_company'
            WHEN n_listed > 1 THEN 'ambiguous_company' ELSE 'ok' END AS status,
       company, effect_date,
       IF(n_listed = 1, company_id, NULL) AS company_id,
       IF(n_listed = 1, abrv || '-' || strftime(effect_date, '%y%m%d') || '.xlsx', NULL) AS stored_file_name
FROM (SELECT DISTINCT workbook_id FROM filled_cells WHERE sheet = 'Rates')
LEFT JOIN sound USING (workbook_id)
LEFT JOIN company_names USING (company)
