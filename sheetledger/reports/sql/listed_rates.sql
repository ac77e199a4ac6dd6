SELECT company_id, name, effective_date, level, rate
FROM staff_rates
WHERE name IS NOT NULL AND company_id IS NOT NULL AND effective_date IS NOT NULL AND rate IS NOT NULL
QUALIFY staff_id = max(staff_id) OVER (PARTITION BY company_id, name, effective_date)
