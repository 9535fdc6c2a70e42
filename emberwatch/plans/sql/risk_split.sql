WITH classes AS (SELECT risk, count(*) AS n, sum(n) OVER () AS everyone FROM clean GROUP BY risk)
SELECT risk, n AS employee_count, n / everyone AS share,
       (20000 * n + everyone) // (2 * everyone) / 100 AS pct
FROM classes
