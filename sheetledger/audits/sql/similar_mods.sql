-- uses: work_items, mod_headers
WITH scopes AS (
    SELECT *, count(*) OVER (PARTITION BY workbook_id) AS n_names
    FROM (SELECT DISTINCT workbook_id, proj_no, task_no, work_name
          FROM work_items JOIN mod_headers USING (workbook_id)
          WHERE status = 'ok' AND work_name IS NOT NULL)
    QUALIFY n_names >= 3
)
SELECT a.workbook_id AS workbook_a, b.workbook_id AS workbook_b, count(*) AS n_shared,
       count(*) / (a.n_names + b.n_names - count(*)) AS similarity
FROM scopes a JOIN scopes b USING (work_name)
WHERE a.workbook_id < b.workbook_id AND (a.proj_no != b.proj_no OR a.task_no != b.task_no)
GROUP BY a.workbook_id, b.workbook_id, a.n_names, b.n_names
HAVING 5 * count(*) >= 4 * (a.n_names + b.n_names - count(*))
