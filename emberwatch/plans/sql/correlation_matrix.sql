WITH numbers AS (
    SELECT ['designation', 'resource_allocation', 'mental_fatigue_score', 'burn_rate'] AS names,
           [designation, resource_allocation, mental_fatigue_score, burn_rate]::DOUBLE[] AS cells,
           unnest(range(16)) AS pair
    FROM (SELECT * FROM clean UNION ALL BY NAME SELECT NULL AS designation)
), pairs AS (
    SELECT names[pair // 4 + 1] AS col_a, names[pair % 4 + 1] AS col_b,
           cells[pair // 4 + 1] AS a, cells[pair % 4 + 1] AS b
    FROM numbers
)
SELECT col_a, col_b, count(a + b) AS n,
       CASE WHEN count(DISTINCT a + 0 * b) > 1 AND count(DISTINCT b + 0 * a) > 1
            THEN corr(a, b) END AS r,
       round_even(r, 3) AS r_shown
FROM pairs
GROUP BY col_a, col_b
