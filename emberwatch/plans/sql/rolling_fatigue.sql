SELECT *, count(*) OVER four_weeks AS period_checkins,
       avg(mental_fatigue_score) OVER four_weeks AS period_avg_fatigue
FROM (SELECT DISTINCT checkin_id, employee_id, taken_at, mental_fatigue_score FROM checkins)
WHERE COLUMNS(*) IS NOT NULL
WINDOW four_weeks AS (
    PARTITION BY employee_id ORDER BY epoch_us(taken_at)
    RANGE BETWEEN 28 * 86400000000 - 1 PRECEDING AND CURRENT ROW)
