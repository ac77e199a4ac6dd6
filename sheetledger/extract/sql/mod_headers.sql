-- uses: filled_cells, cell_dates
WITH setup AS (SELECT * FROM filled_cells WHERE sheet = 'Task Order Setup'),
parts AS (
    SELECT t.workbook_id,
           right(p.value, 3) AS proj_no,
           regexp_extract_all(t.value, '[0-9]+')[1] AS task_no,
           regexp_extract_all(t.value, '[0-9]+')[2] AS event_no,
           regexp_replace(string_split(t.value, ':')[2], '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS name,
           d.dates[1] AS start_date,
           d.dates[2] AS end_date
    FROM setup t
    JOIN setup p ON p.workbook_id = t.workbook_id AND p.row_no = 2 AND p.col_no = 3
    JOIN cell_dates d ON d.workbook_id = t.workbook_id AND d.sheet = t.sheet
    WHERE t.row_no = 1 AND t.col_no = 3 AND regexp_full_match(right(p.value, 3), '[0-9]{3}')
),
sound AS (SELECT * FROM parts WHERE COLUMNS(*) IS NOT NULL)
SELECT workbook_id, IF(proj_no IS NULL, 'bad_header', 'ok') AS status, proj_no, task_no, event_no, name,
       start_date, end_date, 'MOD' || event_no || '_' || proj_no || '-' || task_no AS stored_file_name
FROM (SELECT DISTINCT workbook_id FROM setup) LEFT JOIN sound USING (workbook_id)
