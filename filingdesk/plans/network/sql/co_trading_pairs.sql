WITH occasions AS (
    SELECT *, count(*) OVER (PARTITION BY owner) AS n
    FROM (
        SELECT DISTINCT owner, ticker, trade_day, transaction_type
        FROM (${buys_and_sales})
        WHERE ticker <> '' AND owner <> ''))
SELECT a.owner AS owner_a, b.owner AS owner_b, count(*) AS shared_occasions,
    count(DISTINCT ticker) AS shared_tickers, max(trade_day) AS last_day,
    count(*) / (a.n + b.n - count(*)) AS overlap
FROM occasions a JOIN occasions b USING (ticker, trade_day, transaction_type)
WHERE a.owner < b.owner
GROUP BY a.owner, b.owner, a.n, b.n
HAVING count(*) >= 2
