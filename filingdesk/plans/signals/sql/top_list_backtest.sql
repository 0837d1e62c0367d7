WITH picks AS (
    SELECT notification_day, ticker, 'top_buy' AS kind FROM (${daily_top_buy})
    UNION ALL SELECT notification_day, ticker, 'top_sell' FROM (${daily_top_sell})
    UNION ALL SELECT notification_day, ticker, 'all' FROM (${daily_ticker_net})),
outcomes AS (
    SELECT notification_day, p.ticker, kind, first(price_ratio ORDER BY trade_day) AS outcome
    FROM picks p
    LEFT JOIN (${price_move_after_trade}) m ON m.ticker = p.ticker
        AND trade_day >= notification_day + 1 AND trade_day <= notification_day + 14
    GROUP BY ALL),
months AS (
    SELECT date_trunc('month', notification_day)::DATE AS filing_month, kind, count(*) AS picks,
        count(outcome) AS n, list(outcome ORDER BY outcome NULLS LAST) AS sorted
    FROM outcomes
    GROUP BY ALL)
SELECT filing_month, kind, picks, n AS priced_picks, sorted[ceil(n / 4)::INT] AS p25_ratio,
    sorted[ceil(n / 2)::INT] AS median_ratio, sorted[ceil(3 * n / 4)::INT] AS p75_ratio,
    median_ratio / max(median_ratio) FILTER (kind = 'all') OVER (PARTITION BY filing_month)
        AS versus_all
FROM months
