-- uses: classified_companies
SELECT company, company_class FROM classified_companies
