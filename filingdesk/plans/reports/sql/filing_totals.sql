SELECT url, min(notification_date) AS filed_at,
    first(ticker ORDER BY notification_date, id) AS ticker,
    first(owner ORDER BY notification_date, id) AS owner,
    min(trade_day) AS first_trade_day, max(trade_day) AS last_trade_day,
    count(*) AS transaction_count,
    sum(if(transaction_type = 'Buy', value, 0))::BIGINT AS buy_value,
    sum(if(transaction_type = 'Sale', value, 0))::BIGINT AS sale_value,
    sum(if(transaction_type IN ('Buy', 'Sale'), 0, value))::BIGINT AS other_value,
    sum(CASE transaction_type WHEN 'Buy' THEN shares WHEN 'Sale' THEN -shares ELSE 0 END)::BIGINT
        AS net_shares
FROM (${stored_trades})
WHERE url <> ''
GROUP BY url
