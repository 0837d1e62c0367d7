SELECT notification_day,
    row_number() OVER (PARTITION BY notification_day ORDER BY net_value DESC, ticker)::INT AS rank,
    ticker, net_value AS total_value
FROM (${daily_ticker_net})
QUALIFY rank <= 20
