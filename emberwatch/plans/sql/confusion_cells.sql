SELECT model_name, unnest([0, 0, 1, 1]) AS actual_risk, unnest([0, 1, 0, 1]) AS predicted_risk,
       unnest([count(*) FILTER (NOT is_positive AND NOT is_flagged),
               count(*) FILTER (NOT is_positive AND is_flagged),
               count(*) FILTER (is_positive AND NOT is_flagged),
               count(*) FILTER (is_positive AND is_flagged)]) AS cases
FROM cases
GROUP BY model_name
