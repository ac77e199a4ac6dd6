SELECT * REPLACE (rate::DOUBLE AS rate)
FROM staff_rates
WHERE name IS NOT NULL
QUALIFY effective_date = max(effective_date) OVER (PARTITION BY name)
