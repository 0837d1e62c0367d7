WITH trades AS (SELECT * FROM (${stored_trades}) WHERE ticker <> '' AND owner <> ''),
months AS (
    SELECT DISTINCT last_day(
        unnest(generate_series(min(trade_day), max(trade_day), INTERVAL 1 DAY))) AS month_end
    FROM trades),
positions AS (
    SELECT ticker, month_end, canonical_owner,
        first(shares_total ORDER BY transaction_date DESC, notification_date DESC, shares_total)
            AS held
    FROM trades
    JOIN (${canonical_owners}) USING (ticker, owner)
    JOIN months ON trade_day <= month_end
    GROUP BY ALL)
SELECT ticker, month_end, count(*) FILTER (held > 0) AS holders, sum(held)::BIGINT AS shares_held,
    (sum(held) - lag(sum(held), 1, 0) OVER (PARTITION BY ticker ORDER BY month_end))::BIGINT
        AS shares_change
FROM positions
GROUP BY ticker, month_end
