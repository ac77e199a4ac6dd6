SELECT c.name AS company, s.name AS staff, effective_date AS agreed_date, staff_id, s.rate AS agreed
FROM staff_rates s JOIN companies c USING (company_id)
WHERE s.rate IS NOT NULL AND effective_date IS NOT NULL
