WITH counted AS (
    SELECT *, count(DISTINCT row_index) OVER (
        PARTITION BY listing_id, ticker, owner, relationship, transaction_date, transaction_type,
            cost, shares, value, shares_total, notification_date, url) AS on_page
    FROM (${lenient_listing_rows}))
SELECT * EXCLUDE (listing_id, feed, fetched_at, row_index, recovered_by, on_page),
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(DISTINCT fetched_at) AS runs_seen, max(on_page) AS copies
FROM counted
GROUP BY ALL
