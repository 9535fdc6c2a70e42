WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r\z', '') AS line,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM source_lines
), terminated AS (
    SELECT *, CASE WHEN is_header THEN replace(line, chr(65279), '') ELSE line END || ',' AS body
    FROM lines
), split AS (
    SELECT *, CASE WHEN regexp_full_match(body, '(("([^"]|"")*"|[^",]*),){9}') THEN [
               nullif(CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
               FOR raw IN regexp_extract_all(body, '("(?:[^"]|"")*"|[^",]*),', 1)] END AS f
    FROM terminated
), headers AS (
    SELECT file_name, [replace(lower(name), ' ', '_') FOR name IN f] IS NOT DISTINCT FROM [
               'employee_id', 'date_of_joining', 'gender', 'company_type', 'wfh_setup_available',
               'designation', 'resource_allocation', 'mental_fatigue_score', 'burn_rate'] AS is_ok
    FROM split
    WHERE is_header
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[2] >= '0001'
                THEN try_cast(f[2] AS DATE) END AS joined,
           CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN try_cast(f[6] AS INT) END AS grade,
           CASE WHEN regexp_full_match(f[7], '-?[0-9]+(\.[0-9]0*)?')
                THEN try_cast(f[7] AS DECIMAL(3, 1)) END AS workload,
           CASE WHEN regexp_full_match(f[8], '-?[0-9]+(\.[0-9]0*)?')
                THEN try_cast(f[8] AS DECIMAL(3, 1)) END AS fatigue,
           CASE WHEN regexp_full_match(f[9], '-?[0-9]+(\.[0-9]{1,2}0*)?')
                THEN try_cast(f[9] AS DECIMAL(3, 2)) END AS burn
    FROM split JOIN headers USING (file_name)
    WHERE NOT is_header AND line <> ''
), judged AS (
    SELECT *, CASE WHEN NOT is_ok THEN 'bad_header'
                   WHEN f IS NULL THEN 'bad_shape'
                   WHEN (f[2] IS NULL) <> (joined IS NULL) OR (f[6] IS NULL) <> (grade IS NULL)
                     OR (f[7] IS NULL) <> (workload IS NULL) OR (f[8] IS NULL) <> (fatigue IS NULL)
                     OR (f[9] IS NULL) <> (burn IS NULL) THEN 'bad_value'
                   ELSE 'loaded' END AS status
    FROM typed
)
SELECT file_name, line_no, status, f[1] AS employee_id, joined AS date_of_joining, f[3] AS gender,
       f[4] AS company_type, f[5] AS wfh_setup_available, grade AS designation,
       workload AS resource_allocation, fatigue AS mental_fatigue_score, burn AS burn_rate
FROM judged WHERE status = 'loaded'
UNION ALL BY NAME
SELECT file_name, line_no, status FROM judged WHERE status <> 'loaded'
