SELECT model_name, employee_id, designation, resource_allocation, mental_fatigue_score, burn_rate,
       probability, (count(*) FILTER (is_flagged) OVER (PARTITION BY employee_id))::INT AS caught_by
FROM latest_scores JOIN eligible USING (employee_id)
WHERE target = 1
QUALIFY NOT is_flagged
