SELECT first_day::TIMESTAMP AS window_start, (first_day + 7)::TIMESTAMP AS window_end,
    row_number() OVER (PARTITION BY first_day ORDER BY sum(direction * value) DESC, ticker)::INT
        AS rank,
    ticker, sum(direction * value)::BIGINT AS net_value
FROM (SELECT *, notification_day - unnest(range(7))::INT AS first_day FROM (${buys_and_sales}))
GROUP BY first_day, ticker
QUALIFY rank <= 20
