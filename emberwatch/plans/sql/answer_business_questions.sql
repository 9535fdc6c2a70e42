-- Whole-number arithmetic rounds each exact quotient once, halves away from zero.
WITH levels AS (
    SELECT dimension, level, count(*) AS n, (100 * sum(burn_rate))::HUGEINT AS hundredths,
           sum(n) OVER (PARTITION BY dimension) AS everyone
    FROM (
        SELECT * REPLACE (designation::VARCHAR AS designation,
                          resource_allocation::VARCHAR AS resource_allocation)
        FROM clean
    ) UNPIVOT INCLUDE NULLS (level FOR dimension IN (
        risk, company_type, wfh_setup_available, designation, gender, resource_allocation))
    GROUP BY dimension, level
)
SELECT dimension, level, n AS employee_count,
       (20000 * n + everyone) // (2 * everyone) / 100 AS pct,
       sign(hundredths) * ((200 * abs(hundredths) + n) // (2 * n)) / 10000 AS avg_burn_rate,
       (rank() OVER (PARTITION BY dimension ORDER BY avg_burn_rate DESC))::INT AS burn_rank
FROM levels
