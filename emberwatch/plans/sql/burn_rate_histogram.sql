WITH cents AS (
    SELECT (100 * burn_rate)::INT AS cent FROM clean
), span AS (
    SELECT if(min(cent) = max(cent), min(cent) - 50, min(cent)) AS low,
           if(min(cent) = max(cent), 100, max(cent) - min(cent)) AS width
    FROM cents
    HAVING count(*) > 0
), bins AS (
    SELECT *, unnest(range(1, 31))::INT AS bin_no FROM span
)
SELECT bin_no,
       round((30 * low + width * (bin_no - 1)) / 3000, 6) AS bin_low,
       round((30 * low + width * bin_no) / 3000, 6) AS bin_high,
       (SELECT count(*) FROM cents WHERE least((cent - low) * 30 // width + 1, 30) = bin_no)
           AS employee_count,
       70 BETWEEN low AND low + width AND least((70 - low) * 30 // width + 1, 30) = bin_no
           AS holds_threshold
FROM bins
