WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY notification_day) AS place
    FROM (${daily_ticker_net})),
balances AS (
    SELECT ticker, notification_day, place, greatest(net_value, 0) AS balance
    FROM days WHERE place = 1
    UNION ALL
    SELECT d.ticker, d.notification_day, d.place,
        greatest(if(b.balance >= 1000000, 0, b.balance) + d.net_value, 0)
    FROM balances b JOIN days d ON d.ticker = b.ticker AND d.place = b.place + 1)
SELECT ticker, notification_day,
    row_number() OVER (PARTITION BY ticker ORDER BY place)::INT AS alert_number, balance
FROM balances
WHERE balance >= 1000000
