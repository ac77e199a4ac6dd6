-- uses: filled_cells
-- The MM/DD/YY tokens of the two header cells that hold dates, in order; null where a token is no calendar day.
SELECT workbook_id, sheet,
       [try_strptime(token, '%m/%d/%y')::DATE
        FOR token IN regexp_extract_all(value, '[0-9]{2}/[0-9]{2}/[0-9]{2,}') IF length(token) = 8] AS dates
FROM filled_cells
WHERE (sheet = 'Task Order Setup' AND row_no = 3 AND col_no = 3) OR (sheet = 'Rates' AND row_no = 5 AND col_no = 2)
