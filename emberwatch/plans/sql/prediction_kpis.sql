SELECT model_name, dimension, level, count(*) AS cases,
       count(*) FILTER (is_positive) AS positives, count(*) FILTER (is_flagged) AS flagged,
       avg((is_flagged = is_positive)::INT) AS accuracy,
       coalesce(avg(is_flagged::INT) FILTER (is_positive), 0) AS recall,
       coalesce(avg(is_flagged::INT) FILTER (NOT is_positive), 0) AS false_alarm_rate
FROM (SELECT * REPLACE (designation::VARCHAR AS designation), 'all' AS "all" FROM cases)
UNPIVOT (level FOR dimension IN (gender, company_type, wfh_setup_available, designation, "all"))
GROUP BY model_name, dimension, level
