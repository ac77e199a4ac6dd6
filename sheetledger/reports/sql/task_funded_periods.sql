WITH funded AS (
    SELECT proj_no, task_no, funded_day, count(*) FILTER (funded_day = start_date) AS n_starting
    FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS funded_day
          FROM budget_events WHERE start_date <= end_date)
    GROUP BY proj_no, task_no, funded_day
),
spans AS (
    SELECT proj_no, task_no, min(funded_day) AS span_start, max(funded_day) AS span_end,
           sum(n_starting)::BIGINT AS n_mods
    FROM (SELECT *,
                 funded_day - row_number() OVER (PARTITION BY proj_no, task_no ORDER BY funded_day)::INTEGER AS span
          FROM funded)
    GROUP BY proj_no, task_no, span
)
SELECT *,
       (span_start - lag(span_end) OVER (PARTITION BY proj_no, task_no ORDER BY span_start) - 1)::INTEGER AS lapse_days
FROM spans
