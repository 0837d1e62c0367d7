WITH pairs AS (${affiliations})
SELECT a.ticker, b.ticker AS other_ticker, count(*) AS shared_owners
FROM pairs a JOIN pairs b ON a.owner = b.owner AND a.ticker <> b.ticker
GROUP BY ALL
