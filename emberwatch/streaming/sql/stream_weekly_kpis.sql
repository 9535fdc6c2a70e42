SELECT date_trunc('week', make_timestamp(epoch_us(taken_at)))::DATE AS week_start,
       count(*) FILTER (NOT is_late) AS checkin_count,
       count(*) FILTER (NOT is_late AND burn_rate >= 0.70) AS high_risk_count,
       avg(burn_rate) FILTER (NOT is_late) AS avg_burn_rate,
       count(*) FILTER (is_late) AS late_count
FROM (
    SELECT *, epoch_us(received_at) - epoch_us(taken_at) > 168 * 3600000000 AS is_late
    FROM burn_checkins
)
GROUP BY 1
