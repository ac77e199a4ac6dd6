-- uses: latest_rates, current_rate_sheet
WITH dated AS (SELECT * FROM staff_rates WHERE name IS NOT NULL AND effective_date IS NOT NULL),
flags AS (
    SELECT name, effective_date AS latest_date, count(*) > 1 AS tied,
           name NOT IN (SELECT staff_name FROM current_rate_sheet) AS dropped,
           name IN (SELECT name FROM dated GROUP BY name HAVING count(DISTINCT company_id) > 1) AS shared_name,
           bool_or(EXISTS (SELECT 1 FROM dated d
                           WHERE d.company_id = l.company_id AND d.effective_date > l.effective_date)) AS stale
    FROM latest_rates l
    GROUP BY name, effective_date
)
SELECT * FROM flags WHERE tied OR dropped OR shared_name OR stale
