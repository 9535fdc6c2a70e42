SELECT resource_allocation IS NULL AS missing_resource,
       mental_fatigue_score IS NULL AS missing_fatigue,
       burn_rate IS NULL AS missing_burn_rate,
       count(*) AS row_count,
       count(*) / (SELECT count(*) FROM workforce_raw) AS share,
       count(*) FILTER (burn_rate >= 0.70) AS high_risk_count,
       avg(burn_rate) AS avg_burn_rate
FROM workforce_raw
GROUP BY 1, 2, 3
