SELECT * EXCLUDE (recovered_by)
FROM (${lenient_listing_rows}) AS lenient
SEMI JOIN (${rejected_rows_quarantine}) AS rejected USING (listing_id, row_index)
