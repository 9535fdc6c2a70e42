SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS employees,
       count(*) FILTER (a.is_flagged AND b.is_flagged) AS both_flag,
       count(*) FILTER (a.is_flagged AND NOT b.is_flagged) AS only_a,
       count(*) FILTER (NOT a.is_flagged AND b.is_flagged) AS only_b,
       count(*) FILTER (NOT a.is_flagged AND NOT b.is_flagged) AS neither,
       avg(abs(a.probability - b.probability)) AS mean_abs_difference
FROM latest_scores a JOIN latest_scores b
  ON a.employee_id = b.employee_id AND a.model_name < b.model_name
GROUP BY ALL
