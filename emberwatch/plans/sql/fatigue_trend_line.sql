WITH fit AS (
    SELECT count(DISTINCT mental_fatigue_score) > 1 AS is_defined,
           CASE WHEN is_defined THEN regr_slope(burn_rate, mental_fatigue_score) END AS slope,
           avg(burn_rate) - slope * avg(mental_fatigue_score) AS intercept,
           CASE WHEN is_defined AND count(DISTINCT burn_rate) > 1
                THEN corr(burn_rate, mental_fatigue_score) END AS r
    FROM clean
)
SELECT point_no, 10 * point_no / 99 AS fatigue, intercept + slope * fatigue AS fitted_burn_rate,
       slope, intercept, r
FROM (SELECT *, unnest(range(100))::INT AS point_no FROM fit)
