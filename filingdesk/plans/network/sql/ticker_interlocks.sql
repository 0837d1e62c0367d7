WITH sizes AS (SELECT ticker, count(*) AS n FROM (${affiliations}) GROUP BY ALL)
SELECT l.ticker,
    row_number() OVER (PARTITION BY l.ticker ORDER BY shared_owners DESC, other_ticker)::INT
        AS rank,
    other_ticker, shared_owners, shared_owners / (a.n + b.n - shared_owners) AS overlap
FROM (${ticker_links}) l
JOIN sizes a ON a.ticker = l.ticker
JOIN sizes b ON b.ticker = l.other_ticker
QUALIFY rank <= 5
