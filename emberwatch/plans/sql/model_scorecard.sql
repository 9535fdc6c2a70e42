-- The area follows from the positives' mean rank. Each fraction is rounded half to even.
WITH ranked AS (
    SELECT *, 2 * rank() OVER (PARTITION BY model_name ORDER BY probability)
              + count(*) OVER (PARTITION BY model_name, probability) - 1 AS double_rank
    FROM cases
), counts AS (
    SELECT model_name, count(*) AS n,
           count(*) FILTER (is_positive) AS positives, count(*) FILTER (is_flagged) AS flagged,
           count(*) FILTER (is_positive AND is_flagged) AS tp,
           count(*) FILTER (is_positive = is_flagged) AS correct,
           sum(double_rank) FILTER (is_positive) - positives * (positives + 1) AS double_wins
    FROM ranked
    GROUP BY model_name
), rounded AS (
    SELECT *, [f[1] // f[2] + (2 * (f[1] % f[2]) + f[1] // f[2] % 2 > f[2])::INT FOR f IN [
               [1000 * flagged, n],
               [10000 * correct, n],
               [10000 * tp, greatest(flagged, 1)],
               [10000 * tp, greatest(positives, 1)],
               [20000 * tp, greatest(flagged + positives, 1)],
               [5000 * double_wins, nullif(positives * (n - positives), 0)]]] AS units
    FROM counts
)
SELECT model_name, n AS cases, positives, flagged, units[1] / 10 AS flagged_pct,
       units[2] / 10000 AS accuracy, units[3] / 10000 AS precision, units[4] / 10000 AS recall,
       units[5] / 10000 AS f1, units[6] / 10000 AS roc_auc
FROM rounded
