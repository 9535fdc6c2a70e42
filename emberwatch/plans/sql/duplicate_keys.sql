SELECT employee_id, count(*) AS cnt, count(DISTINCT record) AS versions
FROM workforce_raw AS record
GROUP BY ALL
HAVING cnt > 1
