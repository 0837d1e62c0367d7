WITH net AS (
    SELECT period, date_trunc(period, notification_day)::DATE AS period_start, ticker,
        sum(direction * value)::BIGINT AS net_value, count(*) AS transaction_count
    FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS period FROM (${buys_and_sales}))
    GROUP BY ALL)
SELECT period, period_start, kind,
    row_number() OVER (
        PARTITION BY period, period_start, kind
        ORDER BY if(kind = 'top_buy', -net_value, net_value), ticker)::INT AS rank,
    ticker, net_value, transaction_count
FROM (SELECT *, unnest(['top_buy', 'top_sell']) AS kind FROM net)
QUALIFY rank <= 20
