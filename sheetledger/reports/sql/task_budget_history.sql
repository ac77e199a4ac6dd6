WITH mods AS (
    SELECT event_id, proj_no, task_no, event_no, coalesce(sum(cost), 0) AS amount
    FROM budget_events LEFT JOIN budget_costs USING (event_id)
    WHERE regexp_full_match(event_no, '[0-9]{1,18}')
    GROUP BY ALL
)
SELECT event_id, proj_no, task_no, event_no, (row_number() OVER task)::INTEGER AS mod_seq,
       lead(event_id) OVER task IS NULL AS is_latest, amount::DOUBLE AS mod_cost,
       (sum(amount) OVER task)::DOUBLE AS running_cost, (amount - lag(amount) OVER task)::DOUBLE AS cost_change
FROM mods
WINDOW task AS (PARTITION BY proj_no, task_no ORDER BY event_no::BIGINT, event_id)
