SELECT *, (burn_rate >= 0.70)::INT AS target
FROM clean
WHERE employee_id IS NOT NULL AND gender IS NOT NULL AND company_type IS NOT NULL
  AND wfh_setup_available IS NOT NULL AND designation IS NOT NULL AND burn_rate BETWEEN 0 AND 1
QUALIFY count(*) OVER (PARTITION BY employee_id) = 1
