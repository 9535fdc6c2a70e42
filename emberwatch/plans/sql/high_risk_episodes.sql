WITH steps AS (
    SELECT *, burn_rate >= 0.70 AND lag(burn_rate, 1, 0) OVER history < 0.70 AS is_start,
           lead(taken_at) OVER history AS next_at
    FROM burn_checkins
    WINDOW history AS (PARTITION BY employee_id ORDER BY taken_at, checkin_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (
               PARTITION BY employee_id ORDER BY taken_at, checkin_id) AS episode_no
    FROM steps
)
SELECT employee_id, episode_no, min(taken_at) AS started_at, max(taken_at) AS last_high_at,
       count(*) AS checkin_count, max(burn_rate) AS peak_burn_rate,
       last(next_at ORDER BY taken_at, checkin_id) AS recovered_at
FROM numbered
WHERE burn_rate >= 0.70
GROUP BY ALL
