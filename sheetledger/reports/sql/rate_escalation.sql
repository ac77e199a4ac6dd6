-- uses: consecutive_sheets
SELECT company_id, effective_date, previous_date, count(*) AS n_people,
       count(*) FILTER (new_rate > old_rate) AS n_raised, count(*) FILTER (new_rate < old_rate) AS n_cut,
       median(new_rate / old_rate) AS median_ratio, max(new_rate / old_rate) AS max_ratio
FROM consecutive_sheets
WHERE old_level = new_level AND old_rate > 0 AND new_rate > 0
GROUP BY ALL
