-- uses: staff_costs, mod_events
WITH month_shares AS (
    SELECT workbook_id, date_trunc('month', planned_day)::DATE AS month_start,
           count(*) / any_value(end_date - start_date + 1) AS share
    FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS planned_day
          FROM mod_events WHERE start_date <= end_date)
    GROUP BY ALL
)
SELECT company, staff, month_start, count(DISTINCT workbook_id) AS n_mods, sum(hours * share) AS planned_hours
FROM staff_costs JOIN month_shares USING (workbook_id)
WHERE company IS NOT NULL AND staff IS NOT NULL AND hours IS NOT NULL
GROUP BY ALL
