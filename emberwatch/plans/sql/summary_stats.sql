WITH totals AS (
    SELECT metric, min(cell) AS low, max(cell) AS high, count(*) AS cells,
           (100 * sum(cell))::HUGEINT AS hundredths
    FROM clean UNPIVOT (cell FOR metric IN (resource_allocation, mental_fatigue_score, burn_rate))
    GROUP BY ALL
)
SELECT metric, low::DOUBLE AS min_val,
       sign(hundredths) * ((200 * abs(hundredths) + cells) // (2 * cells)) / 10000 AS avg_val,
       high::DOUBLE AS max_val, coalesce(cells, 0) AS n
FROM unnest(['resource_allocation', 'mental_fatigue_score', 'burn_rate']) t(metric)
LEFT JOIN totals USING (metric)
