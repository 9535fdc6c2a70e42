SELECT employee_id, designation, resource_allocation, mental_fatigue_score, burn_rate,
       round(median(resource_allocation::DOUBLE) OVER (PARTITION BY designation), 9) AS peer_median,
       round(resource_allocation - peer_median, 9) AS excess
FROM eligible
QUALIFY target = 1 AND excess > 0
