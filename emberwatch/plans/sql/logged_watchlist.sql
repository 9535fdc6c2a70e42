SELECT model_name,
       row_number() OVER (PARTITION BY model_name ORDER BY probability DESC, employee_id) AS row_no,
       employee_id, gender, company_type, wfh_setup_available, designation,
       resource_allocation, mental_fatigue_score, burn_rate,
       target AS actual_risk, probability AS burnout_probability
FROM latest_scores JOIN eligible USING (employee_id)
WHERE is_flagged
