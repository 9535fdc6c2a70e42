SELECT model_name, employee_id, probability, probability > 0.5 AS is_flagged
FROM score_log
WHERE probability BETWEEN 0 AND 1 AND employee_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY model_name, employee_id ORDER BY scored_at DESC, score_id DESC) = 1
