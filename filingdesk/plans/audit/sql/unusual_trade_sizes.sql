WITH trades AS (SELECT * FROM (${buys_and_sales}) WHERE value > 0),
peers AS (
    SELECT ticker, transaction_type, count(*) AS peer_count,
        list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value
    FROM trades
    GROUP BY ALL)
SELECT id, ticker, transaction_type, value, peer_count, median_value,
    value / median_value AS times_median
FROM trades JOIN peers USING (ticker, transaction_type)
WHERE peer_count >= 10 AND value >= 20 * median_value::HUGEINT
