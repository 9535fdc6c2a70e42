WITH means AS (
    SELECT employee_id, month_start, avg(burn_rate) AS mean FROM burn_checkins GROUP BY ALL
), changes AS (
    SELECT later.employee_id, (earlier.month_start + INTERVAL 1 MONTH)::DATE AS month_start,
           later.mean - earlier.mean AS change
    FROM means later JOIN means earlier
      ON earlier.employee_id = later.employee_id
     AND earlier.month_start + INTERVAL 2 MONTH = later.month_start
), entries AS (
    SELECT DISTINCT employee_id, program_name, date_trunc('month', started_on)::DATE AS month_start
    FROM enrolments
    WHERE COLUMNS(*) IS NOT NULL
), treated AS (
    SELECT program_name, month_start, count(*) AS n, avg(change) AS change
    FROM entries JOIN changes USING (employee_id, month_start)
    GROUP BY ALL
), untreated AS (
    SELECT month_start, count(*) AS n, avg(change) AS change
    FROM changes ANTI JOIN entries USING (employee_id)
    GROUP BY ALL
)
SELECT program_name, month_start,
       treated.n AS enrolled, round(treated.change, 9) AS enrolled_change,
       coalesce(untreated.n, 0) AS controls, round(untreated.change, 9) AS control_change,
       round(treated.change - untreated.change, 9) AS effect
FROM treated LEFT JOIN untreated USING (month_start)
