WITH points AS (
    SELECT DISTINCT model_name, probability AS threshold,
           count(*) OVER from_top AS flagged,
           count(*) FILTER (is_positive) OVER from_top AS tp,
           count(*) FILTER (is_positive) OVER (PARTITION BY model_name) AS positives
    FROM cases
    WINDOW from_top AS (PARTITION BY model_name ORDER BY probability DESC)
)
SELECT model_name, target_pct, threshold, flagged, tp,
       tp / positives AS recall, tp / flagged AS precision
FROM (SELECT *, unnest([90, 95, 99]) AS target_pct FROM points)
WHERE positives > 0 AND 100 * tp >= target_pct * positives
QUALIFY row_number() OVER (PARTITION BY model_name, target_pct ORDER BY threshold DESC) = 1
