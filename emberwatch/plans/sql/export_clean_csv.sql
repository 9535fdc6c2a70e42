SELECT row_number() OVER (
           ORDER BY employee_id, date_of_joining, gender, company_type, wfh_setup_available,
                    designation, resource_allocation, mental_fatigue_score, burn_rate) AS row_no, *
FROM clean
