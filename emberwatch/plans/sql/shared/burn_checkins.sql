SELECT DISTINCT checkin_id, employee_id, taken_at, received_at, burn_rate,
       date_trunc('month', make_timestamp(epoch_us(taken_at)))::DATE AS month_start
FROM checkins
WHERE employee_id IS NOT NULL AND taken_at IS NOT NULL AND burn_rate IS NOT NULL
