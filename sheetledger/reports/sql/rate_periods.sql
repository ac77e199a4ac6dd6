-- uses: listed_rates
WITH runs AS (
    SELECT company_id, name, level, rate, min(effective_date) AS valid_from, count(*) AS n_dates
    FROM (SELECT *, row_number() OVER (PARTITION BY company_id, name ORDER BY effective_date)
                    - row_number() OVER (PARTITION BY company_id, name, level, rate ORDER BY effective_date) AS run
          FROM listed_rates)
    GROUP BY company_id, name, level, rate, run
)
SELECT company_id, name, valid_from,
       lead(valid_from) OVER (PARTITION BY company_id, name ORDER BY valid_from) - 1 AS valid_to,
       level, rate::DOUBLE AS rate, n_dates
FROM runs
