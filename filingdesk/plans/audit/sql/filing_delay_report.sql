WITH delays AS (
    SELECT ticker, value,
        CASE WHEN notification_day >= trade_day THEN len([
            d FOR d IN generate_series(trade_day + 1, notification_day, INTERVAL 1 DAY)
            IF isodow(d) <= 5])::INT END AS delay
    FROM (${stored_trades}))
SELECT ticker, count(*) AS transaction_count, count(*) - count(delay) AS misdated_count,
    count(*) FILTER (delay > 2) AS late_count,
    coalesce(sum(value) FILTER (delay > 2), 0)::BIGINT AS late_value,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay NULLS LAST)[(9 * count(delay) + 9) // 10] AS p90_delay,
    max(delay) AS max_delay
FROM delays
GROUP BY ticker
