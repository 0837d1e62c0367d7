WITH days AS (
    SELECT ticker, owner, trade_day,
        first(shares_total ORDER BY notification_date DESC, shares_total) AS shares_total
    FROM (${stored_trades})
    GROUP BY ALL),
versions AS (
    SELECT * FROM days
    QUALIFY shares_total IS DISTINCT FROM
        lag(shares_total) OVER (PARTITION BY ticker, owner ORDER BY trade_day))
SELECT ticker, owner, trade_day AS valid_from, lead(trade_day) OVER in_order AS valid_to,
    shares_total, shares_total - lag(shares_total) OVER in_order AS shares_change
FROM versions
WINDOW in_order AS (PARTITION BY ticker, owner ORDER BY trade_day)
