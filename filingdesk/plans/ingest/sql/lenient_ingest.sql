SELECT * FROM (${lenient_listing_rows}) WHERE recovered_by IS NOT NULL
