WITH baseline AS (
    SELECT metric, cell, count(*) AS cells
    FROM clean UNPIVOT (cell FOR metric IN (resource_allocation, mental_fatigue_score, burn_rate))
    GROUP BY ALL
), monthly AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(taken_at)))::DATE AS month_start,
           metric, cell, count(DISTINCT checkin_id) AS cells
    FROM checkins
    UNPIVOT (cell FOR metric IN (resource_allocation, mental_fatigue_score, burn_rate))
    WHERE taken_at IS NOT NULL
    GROUP BY ALL
), merged AS (
    SELECT month_start, metric, cell, cells AS fresh, 0 AS known FROM monthly
    UNION ALL
    SELECT month_start, metric, cell, 0, cells
    FROM (SELECT DISTINCT month_start, metric FROM monthly) JOIN baseline USING (metric)
), gaps AS (
    SELECT *, abs(sum(fresh) OVER (compared ORDER BY cell) / sum(fresh) OVER compared
                  - sum(known) OVER (compared ORDER BY cell) / nullif(sum(known) OVER compared, 0))
              AS gap
    FROM merged
    WINDOW compared AS (PARTITION BY month_start, metric)
)
SELECT month_start, metric, sum(fresh)::BIGINT AS n,
       sum(fresh * cell)::DOUBLE / sum(fresh) AS month_mean,
       sum(known * cell)::DOUBLE / nullif(sum(known), 0) AS baseline_mean,
       max(gap) AS ks_distance
FROM gaps
GROUP BY 1, 2
