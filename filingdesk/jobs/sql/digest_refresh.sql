WITH merged AS (
    WITH trades AS (
        SELECT notification_day, ticker, transaction_type, value FROM (${stored_trades})
        UNION ALL
        SELECT notification_date::DATE, ticker, transaction_type, value
        FROM (SELECT *, unnest(range(inserted)) FROM (${late_filing_merge})))
    SELECT * FROM (${digest_of_trades}))
SELECT merged.*, if(sent.text IS NULL, 'inserted', 'updated') AS action
FROM merged LEFT JOIN (${daily_digest}) AS sent USING (notification_day, seq)
WHERE merged.text IS DISTINCT FROM sent.text
