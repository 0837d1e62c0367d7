WITH buys AS (
    SELECT * FROM (${stored_trades})
    WHERE transaction_type = 'Buy' AND ticker <> '' AND owner <> '')
SELECT d.ticker, d.trade_day, count(DISTINCT owner) AS buyer_count, count(*) AS transaction_count,
    sum(value)::BIGINT AS total_value, max(notification_date) AS known_at
FROM (SELECT DISTINCT ticker, trade_day FROM buys) d
JOIN buys b ON b.ticker = d.ticker AND b.trade_day BETWEEN d.trade_day - 6 AND d.trade_day
GROUP BY ALL
HAVING buyer_count >= 3
