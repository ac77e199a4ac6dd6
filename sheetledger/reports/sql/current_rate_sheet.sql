-- uses: latest_rates, classified_companies
SELECT name AS staff_name, level AS professional_level, company, rate, company_class, file_name AS rate_sheet
FROM latest_rates JOIN classified_companies USING (company_id) JOIN stored_files USING (file_id)
