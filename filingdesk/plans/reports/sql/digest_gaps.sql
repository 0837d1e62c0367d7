WITH stored AS (${stored_trades}),
days AS (
    SELECT unnest(generate_series(min(notification_day), max(notification_day), INTERVAL 1 DAY))
        ::DATE AS notification_day
    FROM stored),
due AS (
    SELECT *, unnest([1, 2, 3]) AS seq, unnest(['summary', 'top_buy', 'top_sell']) AS kind
    FROM days)
SELECT *,
    if(notification_day IN (SELECT notification_day FROM stored), 'no_buy_or_sale', 'no_trades')
        AS reason
FROM due
ANTI JOIN (${daily_digest}) AS sent USING (notification_day, seq)
