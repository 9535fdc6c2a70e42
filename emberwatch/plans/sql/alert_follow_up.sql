WITH alerts AS (
    SELECT employee_id,
           (min(scored_at) AT TIME ZONE 'UTC')::DATE AS first_alert_on,
           (max(scored_at) AT TIME ZONE 'UTC')::DATE AS last_alert_on
    FROM score_log
    WHERE employee_id IS NOT NULL AND probability > 0.5 AND probability <= 1
    GROUP BY employee_id
),
entered AS (
    SELECT * FROM enrolments WHERE COLUMNS(*) IS NOT NULL
)
SELECT a.*,
       CASE WHEN e.enrolment_id IS NOT NULL THEN 'followed_up'
            WHEN a.employee_id IN (SELECT employee_id FROM entered) THEN 'enrolled_before'
            ELSE 'not_reached' END AS status,
       e.program_name,
       (e.started_on - a.first_alert_on)::INT AS days_waited
FROM alerts a
LEFT JOIN entered e ON e.employee_id = a.employee_id AND e.started_on >= a.first_alert_on
QUALIFY row_number() OVER (PARTITION BY a.employee_id ORDER BY e.started_on, e.enrolment_id) = 1
