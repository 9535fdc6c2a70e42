WITH judged AS (
    SELECT model_name, burn_rate >= 0.70 AS is_positive, probability > 0.5 AS is_flagged,
           ((epoch_us(taken_at) - epoch_us(scored_at)) // (168 * 3600000000))::INT AS age_weeks
    FROM burn_checkins JOIN score_log USING (employee_id)
    WHERE probability BETWEEN 0 AND 1 AND scored_at <= taken_at
    QUALIFY row_number() OVER (
        PARTITION BY checkin_id, model_name ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT model_name, age_weeks, count(*) AS pairs,
       count(*) FILTER (is_positive) AS positives, count(*) FILTER (is_flagged) AS flagged,
       count(*) FILTER (is_positive AND is_flagged) AS tp,
       tp / greatest(positives, 1) AS recall, tp / greatest(flagged, 1) AS precision
FROM judged
GROUP BY 1, 2
