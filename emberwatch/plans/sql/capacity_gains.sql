WITH ranked AS (
    SELECT model_name, probability, is_positive,
           row_number() OVER (model ORDER BY probability DESC, score_id) AS place,
           count(*) OVER model AS n,
           nullif(count(*) FILTER (is_positive) OVER model, 0) AS positives
    FROM cases
    WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, capacity_pct, count(*) AS reviewed, count(*) FILTER (is_positive) AS reached,
       min(probability) AS lowest_probability,
       reached / positives AS recall, (reached / reviewed) / (positives / n) AS lift
FROM (SELECT *, unnest([1, 5, 10, 20, 50]) AS capacity_pct FROM ranked)
WHERE place <= (capacity_pct * n + 99) // 100
GROUP BY model_name, capacity_pct, n, positives
