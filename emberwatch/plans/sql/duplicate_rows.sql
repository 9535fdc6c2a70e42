SELECT *, count(*) AS cnt
FROM workforce_raw
GROUP BY ALL
HAVING cnt > 1
