SELECT model_name,
       len([edge FOR edge IN range(1, 10) IF edge / 10 <= probability])::INT AS bin_no,
       count(*) AS cases, count(*) FILTER (is_positive) AS positives,
       avg(probability) AS mean_probability, avg(target) AS positive_share,
       avg((probability - target) ** 2) AS brier
FROM cases
GROUP BY 1, 2
