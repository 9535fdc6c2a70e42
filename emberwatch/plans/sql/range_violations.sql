WITH ranges(column_name, low, high) AS (
    VALUES ('designation', 0, 5), ('resource_allocation', 1, 10),
           ('mental_fatigue_score', 0, 10), ('burn_rate', 0, 1)
), cells AS (
    SELECT name, cell
    FROM workforce_raw
    UNPIVOT INCLUDE NULLS (
        cell FOR name IN (designation, resource_allocation, mental_fatigue_score, burn_rate))
)
SELECT column_name,
       count(*) FILTER (cell < low) AS below,
       count(*) FILTER (cell > high) AS above,
       count(*) FILTER (cell BETWEEN low AND high) AS in_range,
       count(name) - count(cell) AS missing
FROM ranges LEFT JOIN cells ON name = column_name
GROUP BY ALL
