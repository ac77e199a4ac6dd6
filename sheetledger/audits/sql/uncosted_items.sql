WITH marked AS (
    SELECT *, EXISTS (SELECT 1 FROM budget_costs c
                      WHERE c.item_type = i.item_type AND c.item_id = i.item_id AND cost IS NOT NULL) AS is_costed
    FROM project_items i
)
SELECT item_type, item_id, sub_id, item_no, name,
       (SELECT min(t.item_id) FROM marked t
        WHERE t.is_costed AND t.item_type = m.item_type AND t.sub_id = m.sub_id AND t.item_no = m.item_no
          AND t.name = m.name) AS twin_item_id
FROM marked m
WHERE NOT is_costed
