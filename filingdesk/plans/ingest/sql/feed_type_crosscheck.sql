SELECT feed, c[5] AS raw_type, transaction_type, count(*) AS row_count,
    sum(value)::BIGINT AS total_value,
    count(*) / sum(count(*)) OVER (PARTITION BY feed) AS feed_share,
    (feed = 'buy' AND transaction_type = 'Sale') OR (feed = 'sale' AND transaction_type = 'Buy')
        AS wrong_feed
FROM (${judged_listing_rows})
WHERE row_index <> 0 AND bad_cell IS NULL
GROUP BY feed, raw_type, transaction_type
