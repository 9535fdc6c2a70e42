WITH fence AS (
    SELECT round(2.5 * quantile_cont(mental_fatigue_score::DOUBLE, 0.25)
                 - 1.5 * quantile_cont(mental_fatigue_score::DOUBLE, 0.75), 9) AS lower_bound
    FROM workforce_raw
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM workforce_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT 'total_rows' AS check_name, '*' AS column_name, count(*) AS figure FROM workforce_raw
UNION ALL SELECT 'total_columns', '*', 9
UNION ALL SELECT 'repeated_rows', '*', count(*)
          FROM (SELECT *, count(*) AS cnt FROM workforce_raw GROUP BY ALL) WHERE cnt > 1
UNION ALL SELECT 'unique_ids', 'employee_id', count(DISTINCT employee_id) FROM workforce_raw
UNION ALL SELECT 'min_len', 'employee_id', min(length(employee_id)) FROM workforce_raw
UNION ALL SELECT 'max_len', 'employee_id', max(length(employee_id)) FROM workforce_raw
UNION ALL SELECT 'non_conforming_ids', 'employee_id', count(*)
          FROM workforce_raw WHERE NOT regexp_full_match(employee_id, 'EMP[0-9]+')
UNION ALL SELECT 'repeated_keys', 'employee_id', count(*)
          FROM (SELECT employee_id FROM workforce_raw GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'missing', column_name, figure
          FROM (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM workforce_raw)
          UNPIVOT (figure FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'distinct_values', name,
                 (SELECT count(*) FROM (SELECT DISTINCT cell FROM cells WHERE column_name = name))
          FROM unnest(['gender', 'company_type', 'wfh_setup_available', 'designation']) t(name)
UNION ALL SELECT 'out_of_range', 'burn_rate', count(*)
          FROM workforce_raw WHERE burn_rate NOT BETWEEN 0 AND 1
UNION ALL SELECT 'low_outliers', 'mental_fatigue_score', count(*)
          FROM workforce_raw WHERE mental_fatigue_score < (SELECT lower_bound FROM fence)
