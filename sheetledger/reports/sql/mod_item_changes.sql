WITH steps AS (
    SELECT event_id,
           lag(event_id) OVER (PARTITION BY proj_no, task_no ORDER BY event_no::BIGINT, event_id) AS previous_event_id
    FROM budget_events
    WHERE regexp_full_match(event_no, '[0-9]{1,18}')
    QUALIFY previous_event_id IS NOT NULL
),
sides AS (
    SELECT s.event_id, item_type, item_no, previous_event_id,
           sum(cost) FILTER (side = previous_event_id) AS old_amount, sum(cost) FILTER (side = s.event_id) AS new_amount
    FROM (SELECT *, unnest([event_id, previous_event_id]) AS side FROM steps) s
    JOIN budget_costs b ON b.event_id = side
    JOIN project_items USING (item_type, item_id)
    WHERE cost IS NOT NULL AND item_no IS NOT NULL
    GROUP BY s.event_id, item_type, item_no, previous_event_id
)
SELECT event_id, item_type, item_no, previous_event_id,
       CASE WHEN old_amount IS NULL THEN 'added' WHEN new_amount IS NULL THEN 'removed' ELSE 'repriced' END AS change,
       old_amount::DOUBLE AS old_cost, new_amount::DOUBLE AS new_cost
FROM sides
WHERE old_amount IS DISTINCT FROM new_amount
