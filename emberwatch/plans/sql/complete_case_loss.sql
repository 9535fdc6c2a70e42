SELECT dimension, level,
       count(*) AS raw_rows,
       count(burn_rate) AS target_rows,
       count(*) FILTER (is_clean) AS clean_rows,
       (raw_rows - clean_rows) / raw_rows AS loss_share,
       avg(burn_rate) AS target_avg_burn_rate,
       avg(burn_rate) FILTER (is_clean) AS clean_avg_burn_rate
FROM (
    SELECT * REPLACE (designation::VARCHAR AS designation),
           resource_allocation + mental_fatigue_score + burn_rate IS NOT NULL AS is_clean
    FROM workforce_raw
) UNPIVOT INCLUDE NULLS (
    level FOR dimension IN (gender, company_type, wfh_setup_available, designation))
GROUP BY dimension, level
