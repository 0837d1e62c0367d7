SELECT *, row_number() OVER (ORDER BY seq DESC, updated_at DESC) = 1 AS is_marker
FROM (
    SELECT 1::BIGINT AS seq, notification_day AS updated_at, count(*) AS stored_rows,
        sum(value)::BIGINT AS total_value
    FROM (${stored_trades})
    GROUP BY notification_day
    UNION ALL
    SELECT 0, DATE '2024-01-03' - 100, 0, 0)
