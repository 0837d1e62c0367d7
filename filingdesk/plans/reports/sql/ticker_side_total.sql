SELECT notification_day, transaction_type, ticker, sum(value)::BIGINT AS total_value
FROM (${buys_and_sales})
GROUP BY ALL
