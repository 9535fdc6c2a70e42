SELECT floor(resource_allocation)::INT AS workload_band,
       floor(mental_fatigue_score)::INT AS fatigue_band,
       count(*) AS headcount,
       count(*) FILTER (risk = 'High Risk') AS high_risk_count,
       high_risk_count / headcount AS high_risk_share,
       avg(burn_rate) AS avg_burn_rate
FROM clean
GROUP BY 1, 2
