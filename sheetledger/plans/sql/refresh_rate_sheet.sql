-- uses: ingest_rate_sheets, staff_rate_lines
WITH history AS (
    SELECT name, level, rate, company_id, effective_date, f.file_id IS NOT NULL AS has_file, file_name
    FROM staff_rates s LEFT JOIN stored_files f ON f.file_id = s.file_id
    UNION ALL
    SELECT name, level, rate::DECIMAL(18, 6), company_id, effect_date, true, file_name
    FROM staff_rate_lines JOIN ingest_rate_sheets USING (workbook_id)
    WHERE status = 'loaded' AND rate IS NOT NULL
),
latest AS (
    SELECT * FROM history WHERE name IS NOT NULL QUALIFY effective_date = max(effective_date) OVER (PARTITION BY name)
)
SELECT latest.name AS staff_name, level AS professional_level, c.name AS company, rate::DOUBLE AS rate,
       k.abrv AS company_class, file_name AS rate_sheet
FROM latest JOIN companies c USING (company_id) JOIN company_classes k USING (class_id)
WHERE has_file
