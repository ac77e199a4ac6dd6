-- The distinct non-blank cells, with their value as a number and as an item label where they are numbers.
SELECT *,
       CASE WHEN contains(num::VARCHAR, 'e') THEN rtrim(num::VARCHAR::DECIMAL(38, 28)::VARCHAR, '0')
            ELSE num::VARCHAR END AS label
FROM (
    SELECT DISTINCT workbook_id, sheet, row_no, col_no, value,
           CASE WHEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND abs(TRY_CAST(value AS DOUBLE)) < 1e9
                THEN TRY_CAST(value AS DOUBLE) END AS num
    FROM sheet_cells
    WHERE value NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
)
