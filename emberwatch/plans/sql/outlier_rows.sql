WITH cells AS (
    SELECT employee_id, metric, cell::DECIMAL(4, 2) AS measured
    FROM clean UNPIVOT (cell FOR metric IN (resource_allocation, mental_fatigue_score, burn_rate))
), fences AS (
    SELECT metric,
           quantile_cont(measured::DOUBLE, 0.25) AS q1, quantile_cont(measured::DOUBLE, 0.75) AS q3,
           round(2.5 * q1 - 1.5 * q3, 9) AS low, round(2.5 * q3 - 1.5 * q1, 9) AS high
    FROM cells
    GROUP BY metric
)
SELECT cells.*, if(measured < low, 'low', 'high') AS side
FROM cells JOIN fences USING (metric)
WHERE measured NOT BETWEEN low AND high
