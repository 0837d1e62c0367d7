-- The stored trades with their times in UTC, and their filing and trade day.
SELECT *, notification_date::DATE AS notification_day, transaction_date::DATE AS trade_day
FROM (
    SELECT * REPLACE (
        timezone('UTC', transaction_date) AS transaction_date,
        timezone('UTC', notification_date) AS notification_date)
    FROM insider_trades)
