WITH stored AS (${stored_trades})
SELECT id, ticker, owner, transaction_date, shares_total,
    shares_total - direction * shares AS implied_before
FROM (${buys_and_sales}) t
WHERE ticker <> '' AND owner <> ''
    AND transaction_date > (
        SELECT min(transaction_date) FROM stored p WHERE p.ticker = t.ticker AND p.owner = t.owner)
    AND NOT EXISTS (
        FROM stored p
        WHERE p.ticker = t.ticker AND p.owner = t.owner AND p.id <> t.id
            AND p.transaction_date <= t.transaction_date
            AND p.shares_total = t.shares_total - t.direction * t.shares)
