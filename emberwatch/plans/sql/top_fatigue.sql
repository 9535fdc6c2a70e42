SELECT (row_number() OVER (
           ORDER BY mental_fatigue_score DESC, employee_id, burn_rate, designation))::INT AS row_no,
       employee_id, mental_fatigue_score, burn_rate, designation
FROM clean
QUALIFY row_no <= 5
