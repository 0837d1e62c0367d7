WITH trades AS (SELECT * FROM (${buys_and_sales}) WHERE ticker <> '' AND owner <> ''),
starts AS (
    SELECT DISTINCT ticker, owner, transaction_type, trade_day FROM trades t
    WHERE NOT EXISTS (
        FROM trades p
        WHERE p.ticker = t.ticker AND p.owner = t.owner AND p.direction = t.direction
            AND t.trade_day - p.trade_day BETWEEN 1 AND 7))
SELECT t.ticker, t.owner, t.transaction_type, s.trade_day AS first_day,
    max(t.trade_day) AS last_day, count(DISTINCT t.trade_day) AS trade_days,
    count(*) AS transaction_count, sum(shares)::BIGINT AS total_shares,
    sum(value)::BIGINT AS total_value
FROM trades t
ASOF JOIN starts s USING (ticker, owner, transaction_type, trade_day)
GROUP BY ALL
HAVING trade_days >= 2
