WITH risks AS (
    SELECT employee_id, month_start, if(burn_rate >= 0.70, 'High Risk', 'Low Risk') AS risk
    FROM burn_checkins
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, month_start ORDER BY taken_at DESC, checkin_id DESC) = 1
)
SELECT later.month_start, coalesce(earlier.risk, 'Unknown') AS risk_before, later.risk AS risk_now,
       count(*) AS employees
FROM risks later LEFT JOIN risks earlier
  ON earlier.employee_id = later.employee_id
 AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
GROUP BY ALL
