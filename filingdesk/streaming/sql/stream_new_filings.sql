SELECT url, fetched_at AS first_seen, feed, ticker, owner, notification_date
FROM (${parse_trade_records})
WHERE url <> ''
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, listing_id, row_index) = 1
