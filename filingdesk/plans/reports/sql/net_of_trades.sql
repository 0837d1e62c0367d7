-- The two sides of a relation called "trades", joined per day and ticker.
SELECT notification_day, ticker, buy_value, sale_value,
    coalesce(buy_value, 0) - coalesce(sale_value, 0) AS net_value
FROM (
    SELECT notification_day, ticker, sum(value)::BIGINT AS buy_value
    FROM trades WHERE transaction_type = 'Buy' GROUP BY ALL) AS bought
FULL JOIN (
    SELECT notification_day, ticker, sum(value)::BIGINT AS sale_value
    FROM trades WHERE transaction_type = 'Sale' GROUP BY ALL) AS sold
USING (notification_day, ticker)
