WITH flawed AS (
    SELECT *, CASE WHEN resource_allocation + mental_fatigue_score + burn_rate IS NULL
                        THEN 'missing_measure'
                   WHEN employee_id IS NULL THEN 'missing_id'
                   WHEN gender || company_type || wfh_setup_available || designation IS NULL
                        THEN 'missing_attribute'
                   WHEN burn_rate NOT BETWEEN 0 AND 1 THEN 'burn_rate_out_of_range' END AS flaw
    FROM workforce_raw
)
SELECT * EXCLUDE (flaw), coalesce(flaw, 'repeated_id') AS reason
FROM flawed
QUALIFY flaw IS NOT NULL OR count(*) FILTER (flaw IS NULL) OVER (PARTITION BY employee_id) > 1
