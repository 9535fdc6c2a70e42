SELECT employee_id,
       (dense_rank() OVER (ORDER BY gender) - 1)::INT AS gender_code,
       (dense_rank() OVER (ORDER BY company_type) - 1)::INT AS company_type_code,
       (dense_rank() OVER (ORDER BY wfh_setup_available) - 1)::INT AS wfh_setup_code,
       designation,
       resource_allocation::DOUBLE AS resource_allocation,
       mental_fatigue_score::DOUBLE AS mental_fatigue_score,
       target
FROM eligible
