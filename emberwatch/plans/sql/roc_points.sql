SELECT DISTINCT model_name, probability AS threshold,
       count(*) FILTER (is_positive) OVER from_top AS tp,
       count(*) FILTER (NOT is_positive) OVER from_top AS fp,
       tp / nullif(count(*) FILTER (is_positive) OVER model, 0) AS tpr,
       fp / nullif(count(*) FILTER (NOT is_positive) OVER model, 0) AS fpr,
       tp / (tp + fp) AS precision
FROM cases
WINDOW model AS (PARTITION BY model_name),
       from_top AS (PARTITION BY model_name ORDER BY probability DESC)
