SELECT clean.* FROM clean ANTI JOIN winning_changes USING (employee_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, is_deleted),
       monthname(date_of_joining) AS joining_month,
       if(burn_rate >= 0.70, 'High Risk', 'Low Risk') AS risk
FROM winning_changes
WHERE NOT is_deleted AND resource_allocation + mental_fatigue_score + burn_rate IS NOT NULL
