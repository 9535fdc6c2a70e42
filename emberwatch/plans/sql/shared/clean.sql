SELECT employee_id, date_of_joining, monthname(date_of_joining) AS joining_month,
       gender, company_type, wfh_setup_available, designation,
       resource_allocation, mental_fatigue_score, burn_rate,
       CASE WHEN burn_rate >= 0.70 THEN 'High Risk' ELSE 'Low Risk' END AS risk
FROM workforce_raw
WHERE resource_allocation IS NOT NULL AND mental_fatigue_score IS NOT NULL AND burn_rate IS NOT NULL
