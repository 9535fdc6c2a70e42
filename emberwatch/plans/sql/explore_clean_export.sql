WITH cents AS (
    SELECT (100 * burn_rate)::INT AS cent FROM eligible
), bins AS (
    SELECT if(min(cent) = max(cent), min(cent) - 50, min(cent)) AS low,
           if(min(cent) = max(cent), 100, max(cent) - min(cent)) AS width,
           unnest(range(1, 31)) AS bin_no
    FROM cents
    HAVING count(*) > 0
), line AS (
    SELECT count(DISTINCT mental_fatigue_score) > 1 AS is_defined,
           CASE WHEN is_defined THEN regr_slope(burn_rate, mental_fatigue_score) END AS slope,
           avg(burn_rate) - slope * avg(mental_fatigue_score) AS intercept
    FROM eligible
    HAVING count(*) > 0
), numbers AS (
    SELECT ['designation', 'resource_allocation', 'mental_fatigue_score', 'burn_rate'] AS names,
           [designation, resource_allocation, mental_fatigue_score, burn_rate]::DOUBLE[] AS cells,
           unnest(range(16)) AS pair
    FROM eligible
), pairs AS (
    SELECT names[pair // 4 + 1] || ':' || names[pair % 4 + 1] AS name,
           cells[pair // 4 + 1] AS a, cells[pair % 4 + 1] AS b
    FROM numbers
), boxes AS (
    SELECT metric, quantile_cont(cell::DOUBLE, [0.25, 0.5, 0.75]) AS quartiles
    FROM eligible
    UNPIVOT (cell FOR metric IN (resource_allocation, mental_fatigue_score, burn_rate))
    GROUP BY ALL
)
SELECT 1 AS chart, bin_no::VARCHAR AS label,
       (SELECT count(*) FROM cents WHERE least((cent - low) * 30 // width + 1, 30) = bin_no)::DOUBLE
           AS figure
FROM bins
UNION ALL SELECT 2, gender, avg(burn_rate) FROM eligible GROUP BY 2
UNION ALL SELECT 3, company_type, avg(burn_rate) FROM eligible GROUP BY 2
UNION ALL SELECT 4, wfh_setup_available, avg(burn_rate) FROM eligible GROUP BY 2
UNION ALL SELECT 5, designation::VARCHAR, avg(burn_rate) FROM eligible GROUP BY 2
UNION ALL SELECT 6, unnest(['slope', 'intercept']), unnest([slope, intercept]) FROM line
UNION ALL SELECT 7, resource_allocation::VARCHAR, avg(burn_rate) FROM eligible GROUP BY 2
UNION ALL SELECT 8, name,
                 CASE WHEN count(DISTINCT a) > 1 AND count(DISTINCT b) > 1 THEN corr(a, b) END
          FROM pairs GROUP BY 2
UNION ALL SELECT 9, metric || unnest([':q1', ':median', ':q3']), unnest(quartiles) FROM boxes
