SELECT dimension, level, count(*) AS headcount, avg(burn_rate) AS avg_burn_rate,
       count(*) FILTER (risk = 'High Risk') AS high_risk_count,
       high_risk_count / headcount AS high_risk_share
FROM (SELECT * REPLACE (designation::VARCHAR AS designation), 'all' AS "all" FROM clean)
UNPIVOT INCLUDE NULLS (level FOR dimension IN (
    gender, company_type, wfh_setup_available, designation, joining_month, "all"))
GROUP BY dimension, level
