WITH trades AS (
    SELECT * EXCLUDE (listing_id, feed, fetched_at, row_index, recovered_by),
        bool_or(recovered_by = 'none') AS is_captured
    FROM (${lenient_listing_rows})
    GROUP BY ALL),
classed AS (
    SELECT notification_date::DATE AS notification_day, value,
        CASE WHEN is_captured THEN 'captured'
             WHEN NOT is_captured THEN 'rules'
             WHEN notification_date::DATE + 1 NOT IN (
                 SELECT timezone('UTC', fetched_at)::DATE FROM listing_rows) THEN 'no_run'
             ELSE 'not_listed' END AS fate
    FROM trades)
SELECT notification_day, count(*) AS listed_trades,
    count(*) FILTER (fate = 'captured') AS captured,
    count(*) FILTER (fate = 'rules') AS lost_to_rules,
    count(*) FILTER (fate = 'no_run') AS lost_no_run,
    count(*) FILTER (fate = 'not_listed') AS lost_not_listed,
    coalesce(sum(value) FILTER (fate <> 'captured'), 0)::BIGINT AS missed_value
FROM classed
GROUP BY ALL
