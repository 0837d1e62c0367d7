SELECT notification_day, if(notification_day < '2024-07-01', 1, 2)::BIGINT AS seq,
    1::BIGINT AS log_entries, count(*) AS stored_rows, count(*) AS distinct_ids,
    sum(value)::BIGINT AS total_value
FROM (${stored_trades})
GROUP BY notification_day
