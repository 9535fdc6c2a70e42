WITH month_ends AS (
    SELECT * FROM burn_checkins
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, month_start ORDER BY taken_at DESC, checkin_id DESC) = 1
), figures AS (
    SELECT month_start, count(*) AS employees, avg(burn_rate) AS avg_burn_rate,
           count(*) FILTER (burn_rate >= 0.70) AS high_risk_count,
           high_risk_count / employees AS high_risk_share
    FROM month_ends
    GROUP BY month_start
)
SELECT later.*, later.high_risk_share - earlier.high_risk_share AS share_change
FROM figures later LEFT JOIN figures earlier
  ON earlier.month_start + INTERVAL 1 MONTH = later.month_start
