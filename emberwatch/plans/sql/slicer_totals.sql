SELECT coalesce(nullif(concat_ws(',',
           if(grouping(gender) = 0, 'gender', NULL),
           if(grouping(company_type) = 0, 'company_type', NULL),
           if(grouping(wfh_setup_available) = 0, 'wfh_setup_available', NULL),
           if(grouping(designation) = 0, 'designation', NULL),
           if(grouping(joining_month) = 0, 'joining_month', NULL)), ''), 'all') AS sliced_by,
       gender, company_type, wfh_setup_available, designation, joining_month,
       count(*) AS headcount, count(*) FILTER (risk = 'High Risk') AS high_risk_count,
       avg(burn_rate) AS avg_burn_rate, avg(mental_fatigue_score) AS avg_fatigue
FROM clean
GROUP BY CUBE (gender, company_type, wfh_setup_available, designation, joining_month)
HAVING headcount > 0
