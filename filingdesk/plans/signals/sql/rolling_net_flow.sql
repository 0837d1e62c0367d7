WITH net AS (${daily_ticker_net})
SELECT d.ticker, d.notification_day, d.net_value,
    sum(e.net_value) FILTER (d.notification_day - e.notification_day < 7)::BIGINT AS net_7d,
    sum(e.net_value) FILTER (d.notification_day - e.notification_day < 30)::BIGINT AS net_30d,
    sum(e.net_value)::BIGINT AS net_to_date
FROM net d
JOIN net e ON e.ticker = d.ticker AND e.notification_day <= d.notification_day
GROUP BY ALL
