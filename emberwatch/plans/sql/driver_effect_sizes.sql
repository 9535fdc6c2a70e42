WITH overall AS (
    SELECT avg(burn_rate) AS mean,
           CASE WHEN count(DISTINCT burn_rate) > 1 THEN var_pop(burn_rate) * count(*) END AS squares
    FROM clean
), grouped AS (
    SELECT driver, level, count(*) * (avg(burn) - (SELECT mean FROM overall)) ** 2 AS explained
    FROM (SELECT COLUMNS(*)::VARCHAR, clean.burn_rate AS burn FROM clean)
    UNPIVOT INCLUDE NULLS (level FOR driver IN (
        gender, company_type, wfh_setup_available,
        designation, resource_allocation, mental_fatigue_score))
    GROUP BY driver, level
)
SELECT driver, count(explained) AS levels,
       sum(explained) / (SELECT squares FROM overall) AS eta_squared
FROM unnest(['gender', 'company_type', 'wfh_setup_available',
             'designation', 'resource_allocation', 'mental_fatigue_score']) t(driver)
LEFT JOIN grouped USING (driver)
GROUP BY driver
