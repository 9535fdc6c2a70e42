WITH cells AS (
    SELECT metric, cell::DOUBLE AS cell
    FROM clean UNPIVOT (cell FOR metric IN (resource_allocation, mental_fatigue_score, burn_rate))
), boxes AS (
    SELECT metric, round(quantile_cont(cell, 0.5), 9) AS median,
           round(quantile_cont(cell, 0.25), 9) AS q1, round(quantile_cont(cell, 0.75), 9) AS q3,
           round(2.5 * q1 - 1.5 * q3, 9) AS low, round(2.5 * q3 - 1.5 * q1, 9) AS high
    FROM cells
    GROUP BY metric
)
SELECT metric, count(cell) AS n, q1, median, q3,
       least(q1, min(cell) FILTER (cell BETWEEN low AND high)) AS whisker_low,
       greatest(q3, max(cell) FILTER (cell BETWEEN low AND high)) AS whisker_high,
       count(*) FILTER (cell NOT BETWEEN low AND high) AS outliers
FROM unnest(['resource_allocation', 'mental_fatigue_score', 'burn_rate']) t(metric)
LEFT JOIN boxes USING (metric) LEFT JOIN cells USING (metric)
GROUP BY metric, q1, median, q3
