WITH RECURSIVE pairs AS (${affiliations}),
links AS (${ticker_links}),
reach (ticker, origin) AS (
    SELECT ticker, ticker FROM pairs
    UNION
    SELECT other_ticker, origin FROM reach JOIN links USING (ticker) WHERE origin < other_ticker),
named AS (SELECT ticker, min(origin) AS component FROM reach GROUP BY ALL)
SELECT *
FROM named
JOIN (
    SELECT component, count(DISTINCT ticker) AS component_tickers,
        count(DISTINCT owner) AS component_owners
    FROM named JOIN pairs USING (ticker)
    GROUP BY ALL) USING (component)
