WITH facts (table_name, notification_day, is_before, is_after, is_kept, amount) AS (
    SELECT 'trades', notification_day, true, is_removed IS NULL, is_removed IS NULL, value
    FROM (${stored_trades})
    LEFT JOIN (SELECT id, true AS is_removed FROM (${doubled_day_repair})) USING (id)
    UNION ALL
    SELECT 'holdings',
        first(notification_day ORDER BY transaction_date DESC, notification_date DESC),
        true, false, false, 0
    FROM (${stored_trades})
    GROUP BY ticker, owner
    UNION ALL
    SELECT 'holdings', notification_date::DATE, false, true, action = 'unchanged', shares_total
    FROM (${holdings_upsert}))
SELECT table_name, notification_day, count(*) FILTER (is_before) AS rows_before,
    count(*) FILTER (is_after) AS rows_after, count(*) FILTER (is_kept) AS rows_kept,
    coalesce(sum(amount) FILTER (is_after), 0)::BIGINT AS total_after
FROM facts
GROUP BY ALL
