-- uses: classified_companies
SELECT proj_no, class_id, company_class, count(DISTINCT company_id) AS n_companies, sum(b.cost)::DOUBLE AS cost,
       sum(b.cost)::DOUBLE / nullif(sum(sum(b.cost)) OVER (PARTITION BY proj_no), 0)::DOUBLE AS share
FROM budget_costs b JOIN budget_events USING (event_id) LEFT JOIN classified_companies USING (company_id)
WHERE b.cost IS NOT NULL
GROUP BY proj_no, class_id, company_class
