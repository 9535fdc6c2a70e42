WITH counts AS (
    SELECT column_name, level, count(*) AS employee_count
    FROM (SELECT COLUMNS(*)::VARCHAR FROM workforce_raw)
    UNPIVOT INCLUDE NULLS (
        level FOR column_name IN (gender, company_type, wfh_setup_available, designation))
    GROUP BY ALL
), standards AS (
    SELECT 'gender' AS name, unnest(['Female', 'Male']) AS standard_value
    UNION ALL SELECT 'company_type', unnest(['Product', 'Service'])
    UNION ALL SELECT 'wfh_setup_available', unnest(['No', 'Yes'])
    UNION ALL SELECT 'designation', unnest(['0', '1', '2', '3', '4', '5'])
)
SELECT counts.*, coalesce(level = standard_value, false) AS is_standard, standard_value
FROM counts LEFT JOIN standards
  ON name = column_name
 AND lower(standard_value)
     = translate(trim(level, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
