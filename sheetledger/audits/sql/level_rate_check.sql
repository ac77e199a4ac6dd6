-- uses: staff_rate_lines, level_rates
WITH listed AS (
    SELECT workbook_id, level, arg_min(rate, row_no) AS level_rate FROM level_rates WHERE rate IS NOT NULL GROUP BY ALL
)
SELECT workbook_id, row_no, name, level, rate, level_rate,
       CASE sign(rate::VARCHAR::DECIMAL(18, 6) - level_rate::VARCHAR::DECIMAL(18, 6))
           WHEN 0 THEN 'match' WHEN 1 THEN 'above' WHEN -1 THEN 'below' ELSE 'no_level_rate' END AS status
FROM staff_rate_lines LEFT JOIN listed USING (workbook_id, level)
WHERE rate IS NOT NULL
