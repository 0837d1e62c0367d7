WITH RECURSIVE tickers AS (
    SELECT ticker, sum(transaction_count) AS n FROM (${affiliations}) GROUP BY ALL),
links AS (${ticker_links}),
reached (ticker, hops, via_ticker) USING KEY (ticker) AS (
    (SELECT ticker, 0, NULL::VARCHAR FROM tickers ORDER BY n DESC, ticker LIMIT 1)
    UNION ALL
    SELECT other_ticker, min(hops) + 1, min(ticker)
    FROM reached JOIN links USING (ticker)
    WHERE other_ticker NOT IN (SELECT ticker FROM recurring.reached)
    GROUP BY other_ticker)
SELECT ticker, hops, via_ticker FROM tickers LEFT JOIN reached USING (ticker)
