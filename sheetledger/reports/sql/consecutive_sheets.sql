-- uses: listed_rates
-- Every name on a company's sheet or on its sheet before, with the level and rate on both.
WITH steps AS (
    SELECT company_id, effective_date,
           lag(effective_date) OVER (PARTITION BY company_id ORDER BY effective_date) AS previous_date
    FROM (SELECT DISTINCT company_id, effective_date FROM listed_rates)
    QUALIFY previous_date IS NOT NULL
),
named AS (
    SELECT DISTINCT s.*, name
    FROM steps s JOIN listed_rates r
        ON r.company_id = s.company_id AND r.effective_date IN (s.effective_date, s.previous_date)
)
SELECT s.*, o.level AS old_level, n.level AS new_level, o.rate::DOUBLE AS old_rate, n.rate::DOUBLE AS new_rate
FROM named s
LEFT JOIN listed_rates o ON o.company_id = s.company_id AND o.name = s.name AND o.effective_date = s.previous_date
LEFT JOIN listed_rates n ON n.company_id = s.company_id AND n.name = s.name AND n.effective_date = s.effective_date
