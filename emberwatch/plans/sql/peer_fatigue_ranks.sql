SELECT employee_id, designation, company_type, mental_fatigue_score,
       count(*) OVER peer_group AS peers,
       rank() OVER (peer_group ORDER BY mental_fatigue_score DESC) AS fatigue_rank,
       (rank() OVER (peer_group ORDER BY mental_fatigue_score) - 1) / peers AS share_below
FROM eligible
WINDOW peer_group AS (PARTITION BY designation, company_type)
