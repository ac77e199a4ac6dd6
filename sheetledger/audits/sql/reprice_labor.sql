-- uses: staff_costs, agreed_rates
WITH latest AS (
    SELECT * FROM agreed_rates
    QUALIFY row_number() OVER (PARTITION BY company, staff ORDER BY agreed_date DESC, staff_id DESC) = 1
)
SELECT workbook_id, company, sum(c.hours) AS hours, sum(cost) AS workbook_cost,
       sum(c.hours * coalesce(agreed::DOUBLE, rate)) AS repriced_cost,
       sum(IF(agreed IS NULL, c.hours, 0)) AS unmatched_hours
FROM staff_costs c LEFT JOIN latest USING (company, staff)
WHERE company IS NOT NULL AND cost IS NOT NULL
GROUP BY workbook_id, company
