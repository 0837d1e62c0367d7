WITH trades AS (${lenient_listing_rows}),
times AS (
    SELECT fetched_at, feed, listing_id, notification_date AS filed_at, max(row_index) AS row_index,
        median(epoch(notification_date)) OVER (PARTITION BY fetched_at, feed, listing_id) AS middle
    FROM trades
    GROUP BY fetched_at, feed, listing_id, notification_date),
closing AS (
    SELECT * FROM times
    QUALIFY row_number() OVER (
        PARTITION BY fetched_at, feed ORDER BY middle, listing_id DESC, row_index DESC) <= 5),
gaps AS (
    SELECT *, lag(filed_at) OVER (PARTITION BY fetched_at, feed ORDER BY filed_at DESC) AS newer
    FROM closing),
unbroken AS (
    SELECT * FROM gaps
    QUALIFY coalesce(max(len([
        day FOR day IN generate_series(filed_at::DATE + 1, newer::DATE, INTERVAL 1 DAY)
        IF isodow(day) < 6])) OVER (PARTITION BY fetched_at, feed ORDER BY filed_at DESC), 0) <= 1),
ends AS (
    SELECT fetched_at, feed,
        first(filed_at ORDER BY middle, listing_id DESC, row_index DESC) AS ends_at
    FROM unbroken
    GROUP BY ALL)
SELECT fetched_at, feed, count(notification_date) AS listed_rows,
    count(recovered_by) AS report_day_rows,
    min(ends_at) AS oldest_filing, max(notification_date) AS newest_filing,
    coalesce(oldest_filing < fetched_at::DATE - 1, false) AS covers_report_day
FROM (SELECT DISTINCT timezone('UTC', fetched_at) AS fetched_at, feed FROM listing_rows) AS runs
LEFT JOIN trades USING (fetched_at, feed)
LEFT JOIN ends USING (fetched_at, feed)
GROUP BY fetched_at, feed
