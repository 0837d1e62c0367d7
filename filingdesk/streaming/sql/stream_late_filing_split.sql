SELECT notification_day, transaction_type,
    count(*) FILTER (notification_day >= report_day) AS transaction_count,
    sum(if(notification_day >= report_day, value, 0))::BIGINT AS total_value,
    count(*) FILTER (notification_day < report_day) AS late_count,
    sum(if(notification_day < report_day, value, 0))::BIGINT AS late_value
FROM (${checked_staged_trades}) JOIN (${dated_batches}) USING (batch_id)
WHERE notification_date IS NOT NULL AND transaction_type IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
