SELECT notification_day, relationship, transaction_type, count(*) AS transaction_count,
    sum(value)::BIGINT AS total_value,
    row_number() OVER (
        PARTITION BY notification_day ORDER BY sum(value) DESC, relationship, transaction_type
    )::INT AS rank
FROM (${stored_trades})
GROUP BY notification_day, relationship, transaction_type
