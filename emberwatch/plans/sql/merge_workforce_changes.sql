SELECT r.*, 'kept' AS origin
FROM workforce_raw r ANTI JOIN winning_changes USING (employee_id)
UNION ALL
SELECT c.* EXCLUDE (change_id, changed_at, is_deleted),
       CASE WHEN EXISTS (FROM workforce_raw r WHERE r.employee_id = c.employee_id)
            THEN 'updated' ELSE 'inserted' END
FROM winning_changes c
WHERE NOT is_deleted
