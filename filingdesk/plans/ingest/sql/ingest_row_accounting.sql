WITH fates AS (
    SELECT *,
        CASE WHEN row_index = 0 THEN 'skipped'
             WHEN bad_cell IS NOT NULL THEN 'rejected'
             WHEN notification_date <= fetched_at::DATE - 1 THEN 'too_old'
             WHEN notification_date >= fetched_at::DATE THEN 'too_new'
             ELSE 'kept' END AS fate
    FROM (${judged_listing_rows}))
SELECT fetched_at, feed, count(DISTINCT listing_id) AS pages, count(*) AS matched_rows,
    count(*) FILTER (fate = 'skipped') AS skipped_rows,
    count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(*) FILTER (fate = 'too_old') AS too_old_rows,
    count(*) FILTER (fate = 'too_new') AS too_new_rows,
    count(*) FILTER (fate = 'kept') AS kept_rows
FROM fates
GROUP BY ALL
