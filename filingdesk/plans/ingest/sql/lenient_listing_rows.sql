-- The rows that parse leniently; recovered_by is null unless they were filed the day before.
SELECT listing_id, feed, fetched_at, row_index, ticker, owner, relationship, transaction_date,
    transaction_type, lenient_cost AS cost, shares, value, shares_total,
    lenient_filed_at AS notification_date, url,
    CASE WHEN lenient_filed_at::DATE <> fetched_at::DATE - 1 THEN NULL
         WHEN row_index = 0 THEN 'first_row'
         WHEN contains(c[6], ',') THEN 'grouped_price'
         WHEN year(lenient_filed_at) < year(fetched_at) THEN 'year_end'
         WHEN lenient_filed_at::TIME = '00:00:00' THEN 'midnight'
         ELSE 'none' END AS recovered_by
FROM (${listing_cells})
WHERE transaction_date IS NOT NULL AND lenient_filed_at IS NOT NULL AND lenient_cost IS NOT NULL
    AND shares IS NOT NULL AND value IS NOT NULL AND shares_total IS NOT NULL
