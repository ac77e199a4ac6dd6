-- uses: mod_rejects, company_name_suggestions
SELECT company, count(*) AS n_costs, count(DISTINCT workbook_id) AS n_mods, sum(r.cost) AS cost,
       suggested_company_id, suggested_name, distance
FROM mod_rejects r JOIN company_name_suggestions USING (company)
WHERE reason = 'unknown_company'
GROUP BY ALL
