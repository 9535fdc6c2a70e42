WITH staged AS (
    SELECT 'raw' AS name, * FROM workforce_raw
    UNION ALL BY NAME
    SELECT 'clean' AS name, * FROM clean
), counts AS (
    SELECT stage,
           count(name) - count(DISTINCT [employee_id]) FILTER (name IS NOT NULL) AS unique_id,
           count(name) - count(*) FILTER (burn_rate BETWEEN 0 AND 1) AS burn_rate_in_range,
           2 * count(name) - count(resource_allocation) - count(mental_fatigue_score)
               AS complete_features
    FROM unnest(['raw', 'clean']) t(stage) LEFT JOIN staged ON name = stage
    GROUP BY ALL
)
SELECT stage, gate, violations, violations = 0 AS passed
FROM counts UNPIVOT (violations FOR gate IN (unique_id, burn_rate_in_range, complete_features))
