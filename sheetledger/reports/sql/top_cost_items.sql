WITH ranked AS (
    SELECT proj_no, item_type, item_id, sum(cost) AS amount,
           rank() OVER (PARTITION BY proj_no ORDER BY sum(cost) DESC)::INTEGER AS cost_rank
    FROM budget_costs JOIN budget_events USING (event_id)
    WHERE cost IS NOT NULL
    GROUP BY proj_no, item_type, item_id
)
SELECT proj_no, item_type, item_id, item_no, name, amount::DOUBLE AS cost, cost_rank
FROM ranked LEFT JOIN project_items USING (item_type, item_id)
WHERE cost_rank <= 10
