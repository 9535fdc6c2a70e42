WITH fits AS (
    SELECT driver, count(*) AS pairs, count(DISTINCT cell) > 1 AS varies,
           CASE WHEN varies AND count(DISTINCT burn_rate) > 1 THEN corr(burn_rate, cell) END AS r,
           CASE WHEN varies THEN regr_slope(burn_rate, cell) END AS slope
    FROM clean UNPIVOT (cell FOR driver IN (designation, resource_allocation, mental_fatigue_score))
    GROUP BY driver
)
SELECT driver, coalesce(pairs, 0) AS n, r, slope,
       (row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, driver))::INT AS driver_rank
FROM unnest(['designation', 'resource_allocation', 'mental_fatigue_score']) t(driver)
LEFT JOIN fits USING (driver)
