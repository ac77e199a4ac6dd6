-- The master list by name. The id and short name mean something only where the name is listed once.
SELECT name AS company, count(*) AS n_listed, min(company_id) AS company_id, min(abrv) AS abrv
FROM companies
GROUP BY name
