WITH peers AS (
    SELECT designation, resource_allocation,
           count(*) FILTER (wfh_setup_available = 'Yes') AS yes_count,
           count(*) FILTER (wfh_setup_available = 'No') AS no_count,
           avg(burn_rate) FILTER (wfh_setup_available = 'Yes') AS yes_avg_burn_rate,
           avg(burn_rate) FILTER (wfh_setup_available = 'No') AS no_avg_burn_rate,
           no_avg_burn_rate - yes_avg_burn_rate AS gap
    FROM clean
    WHERE designation IS NOT NULL
    GROUP BY 1, 2
    HAVING yes_count > 0 AND no_count > 0
)
SELECT *,
       sum(gap * (yes_count + no_count)) OVER () / sum(yes_count + no_count) OVER () AS adjusted_gap
FROM peers
