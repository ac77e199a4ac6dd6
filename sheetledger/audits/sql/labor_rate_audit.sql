-- uses: labor_roster, mod_headers, agreed_rates
SELECT workbook_id, col_no, r.company, r.staff, start_date, rate, agreed_date, agreed::DOUBLE AS agreed_rate,
       CASE sign(rate::VARCHAR::DECIMAL(18, 6) - agreed)
           WHEN 0 THEN 'match' WHEN 1 THEN 'above' WHEN -1 THEN 'below' ELSE 'no_rate' END AS status
FROM labor_roster r
JOIN mod_headers h USING (workbook_id)
LEFT JOIN agreed_rates a ON a.company = r.company AND a.staff = r.staff AND agreed_date <= start_date
WHERE h.status = 'ok' AND r.company IS NOT NULL AND r.staff IS NOT NULL AND rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY workbook_id, col_no ORDER BY agreed_date DESC, staff_id DESC) = 1
