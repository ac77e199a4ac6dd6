-- uses: labor_roster, travel_lines, expense_lines, rate_headers
WITH unrecognised AS (
    SELECT company, count(*) AS n_uses, trim(regexp_replace(lower(company), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS probe
    FROM (SELECT company FROM labor_roster UNION ALL SELECT company FROM travel_lines
          UNION ALL SELECT company FROM expense_lines UNION ALL SELECT company FROM rate_headers)
    WHERE company IS NOT NULL AND company NOT IN (SELECT name FROM companies WHERE name IS NOT NULL)
    GROUP BY company
),
listed AS (
    SELECT company_id, name, trim(regexp_replace(lower(name), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS target FROM companies
),
-- levenshtein counts bytes, so each non-ASCII letter of a pair first borrows a capital, which neither text has left.
pairs AS (
    SELECT *, regexp_replace(probe || target, '[[:ascii:]]', '', 'g') AS letters,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals
    FROM unrecognised JOIN listed ON length(target) BETWEEN length(probe) - 2 AND length(probe) + 2
),
nearest AS (
    SELECT company, company_id, name,
           levenshtein(translate(probe, letters, capitals), translate(target, letters, capitals))::INTEGER AS distance
    FROM pairs
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY distance, company_id) = 1
)
SELECT company, n_uses, company_id AS suggested_company_id, name AS suggested_name, distance
FROM unrecognised LEFT JOIN nearest USING (company)
