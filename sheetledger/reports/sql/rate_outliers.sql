WITH peers AS (
    SELECT staff_id, name, level, year(effective_date)::INTEGER AS rate_year, rate,
           median(rate::DECIMAL(24, 7)) OVER peer_group AS median_rate, count(*) OVER peer_group AS n_peers
    FROM staff_rates
    WHERE level IS NOT NULL AND rate IS NOT NULL AND effective_date IS NOT NULL
    WINDOW peer_group AS (PARTITION BY level, year(effective_date))
)
SELECT * REPLACE (rate::DOUBLE AS rate, median_rate::DOUBLE AS median_rate)
FROM peers
WHERE n_peers >= 5 AND (rate > 3 * median_rate OR rate::DECIMAL(24, 7) * 3 < median_rate)
