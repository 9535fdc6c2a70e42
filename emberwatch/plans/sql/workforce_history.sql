WITH counted AS (
    SELECT *
    FROM workforce_changes
    QUALIFY row_number() OVER (PARTITION BY employee_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT r.*, NULL::BIGINT AS change_id, NULL AS valid_from,
       (SELECT min(changed_at) FROM counted c WHERE c.employee_id = r.employee_id) AS valid_to
FROM workforce_raw r
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, is_deleted), change_id, changed_at,
       lead(changed_at) OVER (PARTITION BY employee_id ORDER BY changed_at)
FROM counted
QUALIFY NOT is_deleted
