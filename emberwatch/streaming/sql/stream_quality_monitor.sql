SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on,
       count(*) AS deliveries,
       count(DISTINCT checkin_id) AS checkin_count,
       count(DISTINCT checkin_id) FILTER (employee_id IS NULL) AS missing_id,
       count(DISTINCT checkin_id) FILTER (NOT regexp_full_match(employee_id, 'EMP[0-9]+'))
           AS non_conforming_id,
       count(DISTINCT checkin_id)
           FILTER (resource_allocation + mental_fatigue_score + burn_rate IS NULL) AS incomplete,
       count(DISTINCT checkin_id) FILTER (burn_rate NOT BETWEEN 0 AND 1) AS out_of_range,
       count(DISTINCT checkin_id) FILTER (taken_at IS NULL) AS undated
FROM checkins
GROUP BY 1
