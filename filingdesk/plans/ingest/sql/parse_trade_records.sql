SELECT * EXCLUDE (c, lenient_cost, lenient_filed_at, bad_cell)
FROM (${judged_listing_rows})
WHERE row_index <> 0 AND bad_cell IS NULL
