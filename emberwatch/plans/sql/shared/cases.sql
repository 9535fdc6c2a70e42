SELECT *, target = 1 AS is_positive, probability > 0.5 AS is_flagged
FROM score_log JOIN eligible USING (employee_id)
WHERE probability BETWEEN 0 AND 1
