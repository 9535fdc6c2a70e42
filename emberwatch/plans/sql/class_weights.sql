WITH classes AS (
    SELECT target, count(*) AS employees, sum(employees) OVER () AS n,
           sum(employees * target) OVER () AS positives
    FROM eligible
    GROUP BY target
), sizes AS (
    SELECT *, (n + 3) // 4 AS tested, (2 * tested * positives + n) // (2 * n) AS tested_positives,
           if(target = 1, tested_positives, tested - tested_positives)::BIGINT AS test_rows,
           employees - test_rows AS train_rows
    FROM classes
)
SELECT target, employees, employees / n AS share, test_rows, train_rows,
       sum(train_rows) OVER () / nullif(train_rows * count(*) FILTER (train_rows > 0) OVER (), 0)
           AS weight
FROM sizes
