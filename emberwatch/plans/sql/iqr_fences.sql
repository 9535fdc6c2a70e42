WITH cells AS (
    SELECT metric, cell::DOUBLE AS cell
    FROM workforce_raw
    UNPIVOT (cell FOR metric IN (resource_allocation, mental_fatigue_score, burn_rate))
), fences AS (
    SELECT metric,
           round(quantile_cont(cell, 0.25), 9) AS q1, round(quantile_cont(cell, 0.75), 9) AS q3,
           round(q3 - q1, 9) AS iqr,
           round(q1 - 1.5 * iqr, 9) AS lower_bound, round(q3 + 1.5 * iqr, 9) AS upper_bound
    FROM cells
    GROUP BY metric
)
SELECT metric, count(cell) AS n, q1, q3, iqr, lower_bound, upper_bound,
       count(*) FILTER (cell < lower_bound) AS low_outliers,
       count(*) FILTER (cell > upper_bound) AS high_outliers
FROM unnest(['resource_allocation', 'mental_fatigue_score', 'burn_rate']) t(metric)
LEFT JOIN fences USING (metric) LEFT JOIN cells USING (metric)
GROUP BY ALL
