-- Both sides' tickers and link for each day of a relation called "trades".
WITH days AS (
    SELECT notification_day,
        list(DISTINCT ticker) FILTER (transaction_type = 'Buy') AS bought,
        list(DISTINCT ticker) FILTER (transaction_type = 'Sale') AS sold
    FROM trades
    WHERE transaction_type IN ('Buy', 'Sale')
    GROUP BY ALL),
sides AS (
    SELECT notification_day, unnest(['Buy', 'Sale']) AS transaction_type,
        unnest([list_sort(coalesce(bought, [])), list_sort(coalesce(sold, []))]) AS tickers
    FROM days)
SELECT notification_day, transaction_type, len(tickers) AS ticker_count, tickers,
    concat('<a href=''https://quotes.example/screener.ashx?v=340&t=',
           array_to_string(tickers, ','), '&o=ticker''>Open ALL in Screener</a>') AS link
FROM sides
