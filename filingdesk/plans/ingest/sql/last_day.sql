SELECT * FROM (${parse_trade_records})
WHERE notification_date > fetched_at::DATE - 1 AND notification_date < fetched_at::DATE
