WITH recent AS (
    SELECT *, row_number() OVER (
               PARTITION BY employee_id ORDER BY taken_at DESC, checkin_id DESC) AS age
    FROM (SELECT DISTINCT checkin_id, employee_id, taken_at, mental_fatigue_score FROM checkins)
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY age <= 3
)
SELECT employee_id, count(*)::INT AS recent_count, max(taken_at) AS last_taken_at,
       arg_min(mental_fatigue_score, age) AS last_fatigue,
       avg(mental_fatigue_score) AS recent_avg_fatigue,
       count(*) = 3 AND sum(mental_fatigue_score) >= 24 AS is_elevated
FROM recent
GROUP BY employee_id
