-- uses: classified_companies
WITH in_force AS (
    SELECT *
    FROM (SELECT *, unnest([DATE '2018-12-31', DATE '2021-07-01', DATE '2023-12-31']) AS as_of FROM staff_rates)
    WHERE name IS NOT NULL AND effective_date <= as_of
    QUALIFY effective_date = max(effective_date) OVER (PARTITION BY as_of, name)
)
SELECT as_of, name AS staff_name, level AS professional_level, company, rate::DOUBLE AS rate, company_class,
       file_name AS rate_sheet, effective_date
FROM in_force JOIN classified_companies USING (company_id) JOIN stored_files USING (file_id)
