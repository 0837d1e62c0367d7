SELECT listing_id, feed, fetched_at, row_index,
    CASE bad_cell WHEN 4 THEN 'date' WHEN 10 THEN 'secDate' WHEN 6 THEN 'cost' WHEN 7 THEN 'shares'
         WHEN 8 THEN 'value' WHEN 9 THEN 'sharesTotal' END AS reason,
    c[bad_cell] AS bad_text
FROM (${judged_listing_rows})
WHERE row_index <> 0 AND bad_cell IS NOT NULL
