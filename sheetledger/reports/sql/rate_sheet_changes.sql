-- uses: consecutive_sheets
SELECT company_id, effective_date, name, previous_date,
       CASE WHEN old_rate IS NULL THEN 'joined' WHEN new_rate IS NULL THEN 'left'
            WHEN old_level IS DISTINCT FROM new_level THEN 'level_changed' ELSE 'rate_changed' END AS change,
       old_level, new_level, old_rate, new_rate
FROM consecutive_sheets
WHERE old_level IS DISTINCT FROM new_level OR old_rate IS DISTINCT FROM new_rate
