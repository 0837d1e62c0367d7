-- Every listing row with the position of its first cell that does not parse.
SELECT *,
    CASE WHEN transaction_date IS NULL THEN 4 WHEN notification_date IS NULL THEN 10
         WHEN cost IS NULL THEN 6 WHEN shares IS NULL THEN 7 WHEN value IS NULL THEN 8
         WHEN shares_total IS NULL THEN 9 END AS bad_cell
FROM (${listing_cells})
