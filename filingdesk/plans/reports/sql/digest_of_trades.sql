-- The messages for each day of a relation called "trades".
WITH kinds (seq, word, transaction_type, direction) AS (
    VALUES (2, 'buy', 'Buy', -1), (3, 'sell', 'Sale', 1)),
listed AS (
    SELECT *, row_number() OVER (
        PARTITION BY notification_day, seq ORDER BY direction * net_value, ticker) AS place
    FROM (${net_of_trades}) AS net
    JOIN (${screener_links_of_trades}) AS links USING (notification_day)
    JOIN kinds USING (transaction_type)
    QUALIFY place <= 20),
totals AS (
    SELECT notification_day, transaction_type, count(*) AS n, sum(value) AS total
    FROM trades GROUP BY ALL)
SELECT notification_day, 1 AS seq, 'summary' AS kind, 'HTML' AS parse_mode,
    '<b>Transaction count and total_value (in $$):</b>' || chr(10) || string_agg(
        transaction_type || ': ' || n || ' (' || total || ')', chr(10) ORDER BY transaction_type
    ) AS text
FROM totals
GROUP BY notification_day
UNION ALL
SELECT notification_day, seq, 'top_' || word, 'HTML',
    '<b>Top 20 ' || word || ':</b>' || chr(10) || string_agg(
        '<a href=''https://quotes.example/quote.ashx?t=' || ticker || '''>' || ticker || '</a>: '
        || net_value, chr(10) ORDER BY place) || chr(10) || link
FROM listed
GROUP BY notification_day, seq, word, link
