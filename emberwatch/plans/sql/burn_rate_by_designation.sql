WITH levels AS (
    SELECT designation, count(*) AS n, (100 * sum(burn_rate))::HUGEINT AS hundredths
    FROM clean
    GROUP BY ALL
)
SELECT designation,
       sign(hundredths) * ((200 * abs(hundredths) + n) // (2 * n)) / 10000 AS avg_burn_rate
FROM levels
